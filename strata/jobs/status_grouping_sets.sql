-- uses: staged
SELECT CASE grouping(order_status, channel) WHEN 0 THEN 'status_channel' WHEN 1 THEN 'status' ELSE 'all' END AS set_name,
       order_status, channel, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM stg_orders GROUP BY GROUPING SETS ((order_status, channel), (order_status), ())
