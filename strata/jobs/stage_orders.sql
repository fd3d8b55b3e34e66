-- uses: staged
SELECT order_id, customer_id, order_date, order_status, channel, total_amount FROM stg_orders
