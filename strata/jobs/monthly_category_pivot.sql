-- uses: staged
WITH l AS (
    SELECT strftime(d.order_date, '%Y-%m') AS ym, p.category, d.line_rev
    FROM stg_done_lines d JOIN stg_products p USING (product_id)
)
SELECT ym AS year_month,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Electronics'), 0), 2) AS DECIMAL(15,2)) AS electronics,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Clothing'), 0), 2) AS DECIMAL(15,2)) AS clothing,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Food'), 0), 2) AS DECIMAL(15,2)) AS food,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Books'), 0), 2) AS DECIMAL(15,2)) AS books,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Home'), 0), 2) AS DECIMAL(15,2)) AS home,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Sports'), 0), 2) AS DECIMAL(15,2)) AS sports,
       CAST(round(coalesce(sum(line_rev) FILTER (WHERE category = 'Toys'), 0), 2) AS DECIMAL(15,2)) AS toys
FROM l GROUP BY ym
