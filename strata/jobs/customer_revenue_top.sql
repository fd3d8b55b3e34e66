-- uses: staged
WITH per AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(line_rev) AS rev
    FROM stg_done_lines GROUP BY customer_id
),
ranked AS (
    SELECT *, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue,
           row_number() OVER (ORDER BY round(rev, 2) DESC, customer_id) AS rk
    FROM per
)
SELECT CAST(rk AS INTEGER) AS rank, r.customer_id, c.customer_name, c.country, r.order_count, r.revenue,
       CAST(((CAST((r.rev) * 1000000 AS HUGEINT) * 2 + (r.order_count) * 10000) // (2 * (r.order_count) * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS avg_order
FROM ranked r LEFT JOIN stg_customers c USING (customer_id)
WHERE rk <= 10
