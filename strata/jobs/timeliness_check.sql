WITH p AS (
    SELECT order_timestamp AS t,
           coalesce(
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y/%m/%d %H:%M') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{2}-\d{2}-\d{4}') THEN try_strptime(order_timestamp, '%d-%m-%Y') END) AS ts
    FROM basket_feed
),
c AS (
    SELECT CASE WHEN t IS NULL THEN 'missing' WHEN ts IS NULL THEN 'unparseable'
                WHEN ts > TIMESTAMP '2026-01-01 00:00:00' THEN 'future'
                WHEN ts < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 730 DAY THEN 'too_old' ELSE 'valid' END AS class
    FROM p
)
SELECT class, count(*) AS row_count, count(*) / (SELECT count(*) FROM basket_feed) AS share FROM c GROUP BY class
