WITH p AS (SELECT basket_id, coalesce(
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y/%m/%d %H:%M') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{2}-\d{2}-\d{4}') THEN try_strptime(order_timestamp, '%d-%m-%Y') END) AS order_ts FROM basket_feed)
SELECT basket_id, order_ts, CAST(year(order_ts) AS INTEGER) AS year, CAST(quarter(order_ts) AS INTEGER) AS quarter,
       CAST(month(order_ts) AS INTEGER) AS month, CAST(day(order_ts) AS INTEGER) AS day_of_month,
       CAST(dayofweek(order_ts) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(order_ts) AS INTEGER) AS iso_week,
       CAST(hour(order_ts) AS INTEGER) AS hour, CAST(date_trunc('month', order_ts) AS DATE) AS month_start,
       strftime(order_ts, '%Y-%m') AS year_month
FROM p
