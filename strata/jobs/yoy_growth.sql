-- uses: staged
WITH m AS (
    SELECT p.category, CAST(year(d.order_date) AS INTEGER) AS year, CAST(month(d.order_date) AS INTEGER) AS month,
           CAST(round(sum(d.line_rev), 2) AS DECIMAL(15,2)) AS revenue
    FROM stg_done_lines d JOIN stg_products p USING (product_id) GROUP BY 1, 2, 3
),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY category, month ORDER BY year) AS prev FROM m)
SELECT category, year, month, revenue, prev AS prev_year_revenue,
       CASE WHEN prev <> 0 THEN CAST((sign((revenue - prev)) * ((abs(CAST(((revenue - prev)) * 1000000 AS HUGEINT)) * 20000 + CAST((prev) * 1000000 AS HUGEINT)) // (2 * CAST((prev) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) END AS yoy_pct
FROM l
