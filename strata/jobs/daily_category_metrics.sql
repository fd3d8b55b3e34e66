-- uses: staged
SELECT l.order_date, p.category,
       count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS total_items,
       CAST(round(sum(l.line_rev), 2) AS DECIMAL(15,2)) AS total_revenue,
       count(DISTINCT l.customer_id) AS unique_customers,
       count(DISTINCT l.product_id) AS unique_products
FROM stg_done_lines l JOIN stg_products p USING (product_id)
GROUP BY l.order_date, p.category
