-- uses: staged
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS ym FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
cats AS (SELECT DISTINCT category FROM stg_products),
rev AS (
    SELECT strftime(d.order_date, '%Y-%m') AS ym, p.category, sum(d.line_rev) AS r
    FROM stg_done_lines d JOIN stg_products p USING (product_id) GROUP BY 1, 2
)
SELECT months.ym AS year_month, cats.category, CAST(round(coalesce(rev.r, 0), 2) AS DECIMAL(15,2)) AS revenue
FROM months CROSS JOIN cats LEFT JOIN rev ON rev.ym = months.ym AND rev.category = cats.category
