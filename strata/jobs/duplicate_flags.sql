SELECT order_id, count(*) AS row_count,
       count(DISTINCT (order_id, customer_id, order_date, order_status, channel, total_amount)) AS distinct_versions,
       count(DISTINCT landing_date) AS landing_dates,
       count(DISTINCT (order_id, customer_id, order_date, order_status, channel, total_amount)) > 1 AS conflicting
FROM order_feed GROUP BY order_id HAVING count(*) > 1
