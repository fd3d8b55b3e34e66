-- uses: staged
WITH b AS (
    SELECT c.country, o.order_status, count(*) AS n
    FROM stg_orders o JOIN stg_customers c USING (customer_id) GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, order_status) AS rk,
           sum(n) OVER (PARTITION BY country) AS total
    FROM b
)
SELECT country, order_status AS mode_status, n AS mode_count, CAST(total AS BIGINT) AS total FROM r WHERE rk = 1
