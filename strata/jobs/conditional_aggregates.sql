-- uses: staged
SELECT channel, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE order_status = 'returned') AS returned_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_amount,
       avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE order_status = 'returned') AS returned_avg
FROM stg_orders GROUP BY channel
