-- uses: staged
SELECT i.product_id, strftime(o.order_date, '%Y-%m') AS year_month, p.category, count(*) AS line_count,
       CAST(sum(i.quantity) AS BIGINT) AS quantity, CAST(round(sum(i.line_rev), 2) AS DECIMAL(15,2)) AS revenue
FROM stg_item_rev i JOIN stg_orders o USING (order_id) JOIN stg_products p USING (product_id)
GROUP BY 1, 2, 3
