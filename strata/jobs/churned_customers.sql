-- uses: staged
SELECT DISTINCT customer_id FROM stg_orders WHERE order_status = 'completed' AND year(order_date) = 2024
EXCEPT
SELECT DISTINCT customer_id FROM stg_orders WHERE order_status = 'completed' AND year(order_date) = 2025
