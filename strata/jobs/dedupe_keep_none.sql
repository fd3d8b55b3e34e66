SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent, landing_date, source_file
FROM order_line_feed
WHERE order_item_id IN (SELECT order_item_id FROM order_line_feed GROUP BY order_item_id HAVING count(*) = 1)
