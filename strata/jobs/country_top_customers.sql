-- uses: staged
WITH per AS (
    SELECT c.country, d.customer_id, sum(d.line_rev) AS rev
    FROM stg_done_lines d JOIN stg_customers c USING (customer_id)
    WHERE year(d.order_date) = 2025
    GROUP BY c.country, d.customer_id
),
t AS (
    SELECT *, sum(rev) OVER (PARTITION BY country) AS crev,
           rank() OVER (PARTITION BY country ORDER BY rev DESC) AS rk
    FROM per
)
SELECT country, customer_id, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue, CAST(rk AS INTEGER) AS rank,
       CAST((sign(rev) * ((abs(CAST((rev) * 1000000 AS HUGEINT)) * 20000 + CAST((crev) * 1000000 AS HUGEINT)) // (2 * CAST((crev) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS share_pct
FROM t WHERE rk <= 100
