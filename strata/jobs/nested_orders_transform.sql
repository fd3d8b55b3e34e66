WITH b AS (
    SELECT *, list_filter(prices, lambda x: x IS NOT NULL) AS present,
           CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN CAST(try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS order_date
    FROM basket_feed
),
t AS (
    SELECT basket_id, customer_id, country, status, CAST(len(products) AS INTEGER) AS item_count,
           CASE WHEN prices IS NOT NULL THEN coalesce(list_sum(present), 0.0) END AS total_amount,
           CASE WHEN len(present) > 0 THEN list_sum(present) / len(present) END AS avg_price,
           order_date, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
    FROM b
)
SELECT *, CASE WHEN total_amount < 200 THEN 'Low' WHEN total_amount < 400 THEN 'Medium'
               WHEN total_amount IS NOT NULL THEN 'High' END AS amount_band
FROM t
