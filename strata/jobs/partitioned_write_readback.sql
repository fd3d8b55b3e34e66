-- uses: staged
SELECT order_id, customer_id, order_date, order_status, total_amount FROM stg_orders
WHERE year(order_date) = 2025 AND month(order_date) = 6
