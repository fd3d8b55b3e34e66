WITH d AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, date_diff('day', order_date, landing_date) AS delay, order_date
    FROM order_feed
)
SELECT order_month,
       CASE WHEN order_date IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative' WHEN delay = 0 THEN 'same_day'
            WHEN delay <= 3 THEN '1_3_days' WHEN delay <= 7 THEN '4_7_days' WHEN delay <= 30 THEN '8_30_days'
            ELSE 'over_30_days' END AS band,
       count(*) AS row_count, CAST(max(delay) AS INTEGER) AS max_delay
FROM d GROUP BY 1, 2
