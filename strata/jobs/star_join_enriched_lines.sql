-- uses: staged
SELECT i.order_item_id, i.order_id, o.order_date, o.order_status, o.customer_id, c.customer_name, c.country,
       c.customer_segment, i.product_id, p.product_name, p.category, i.quantity, i.line_total
FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
JOIN stg_customers c ON c.customer_id = o.customer_id JOIN stg_products p ON p.product_id = i.product_id
