-- uses: staged
WITH b AS (
    SELECT basket_id, customer_id, coalesce(
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y/%m/%d %H:%M') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{2}-\d{2}-\d{4}') THEN try_strptime(order_timestamp, '%d-%m-%Y') END) AS ts
    FROM basket_feed
),
n AS (SELECT *, CAST(ts AS DATE) AS day, row_number() OVER (PARTITION BY customer_id, CAST(ts AS DATE) ORDER BY ts, basket_id) AS turn FROM b),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id) AS turn FROM stg_orders)
SELECT basket_id, n.customer_id, day AS basket_date, order_id, order_status, total_amount
FROM n LEFT JOIN o ON o.customer_id = n.customer_id AND o.order_date = n.day AND o.turn = n.turn
