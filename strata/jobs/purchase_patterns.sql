-- uses: staged
WITH l AS (SELECT d.*, p.category FROM stg_done_lines d JOIN stg_products p USING (product_id)),
per AS (
    SELECT customer_id, count(DISTINCT order_id) AS oc, sum(line_rev) AS rev,
           count(DISTINCT product_id) AS dp, count(DISTINCT category) AS dc,
           list_sort(list_distinct(list(category))) AS cats
    FROM l GROUP BY customer_id
)
SELECT customer_id, oc AS order_count, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue, CAST(((CAST((rev) * 1000000 AS HUGEINT) * 2 + (oc) * 10000) // (2 * (oc) * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS avg_order,
       dp AS distinct_products, dc AS distinct_categories, cats AS categories
FROM per WHERE dc >= 3
