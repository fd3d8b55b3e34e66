-- uses: staged
SELECT order_id, total_amount,
       CASE WHEN total_amount < 200 THEN 'Low' WHEN total_amount < 400 THEN 'Medium' ELSE 'High' END AS amount_band
FROM stg_orders
