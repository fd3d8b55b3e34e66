-- uses: staged
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent, line_total
FROM stg_order_items
