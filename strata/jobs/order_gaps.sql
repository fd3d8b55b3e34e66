-- uses: staged
WITH d AS (SELECT order_id, customer_id, order_date FROM stg_orders WHERE order_status = 'completed'),
l AS (SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev FROM d)
SELECT order_id, customer_id, order_date, prev AS previous_order_date,
       CAST(date_diff('day', prev, order_date) AS INTEGER) AS days_since_previous
FROM l
