-- uses: staged
WITH b AS (
    SELECT d.order_id, c.country, p.category, d.line_rev
    FROM stg_done_lines d JOIN stg_customers c USING (customer_id) JOIN stg_products p USING (product_id)
)
SELECT CASE grouping(country, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'country_total' ELSE 'grand_total' END AS level,
       country, category, count(DISTINCT order_id) AS orders, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS revenue
FROM b GROUP BY ROLLUP (country, category)
