SELECT order_id, customer_id, order_date, order_status, CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       'USD' AS currency, landing_date, source_file
FROM order_feed
