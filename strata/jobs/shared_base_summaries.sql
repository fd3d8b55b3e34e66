-- uses: staged
WITH b AS (
    SELECT d.order_id, d.customer_id, d.line_rev, c.country, p.category, strftime(d.order_date, '%Y-%m') AS ym
    FROM stg_done_lines d JOIN stg_customers c USING (customer_id) JOIN stg_products p USING (product_id)
),
g AS (
    SELECT grouping(country, category, customer_id, ym) AS gid, country, category, customer_id, ym,
           count(DISTINCT order_id) AS oc, sum(line_rev) AS rev
    FROM b GROUP BY GROUPING SETS ((country, ym), (category, ym), (customer_id))
)
SELECT CASE gid WHEN 6 THEN 'country_month' WHEN 10 THEN 'category_month' ELSE 'customer' END AS summary,
       country, category, customer_id, ym AS year_month, oc AS order_count, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue
FROM g
