WITH b AS (
    SELECT basket_id, customer_id, list_distinct(coalesce(products, [])) AS products, coalesce(
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(order_timestamp, '%Y/%m/%d %H:%M') END,
               CASE WHEN regexp_full_match(order_timestamp, '\d{2}-\d{2}-\d{4}') THEN try_strptime(order_timestamp, '%d-%m-%Y') END) AS ts
    FROM basket_feed
),
p AS (
    SELECT *, lag(basket_id) OVER w AS previous_basket_id, coalesce(lag(products) OVER w, []) AS before
    FROM b WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ts, basket_id)
)
SELECT basket_id, customer_id, previous_basket_id,
       list_sort(list_filter(products, lambda x: list_contains(before, x))) AS kept,
       list_sort(list_filter(products, lambda x: NOT list_contains(before, x))) AS added,
       list_sort(list_filter(before, lambda x: NOT list_contains(products, x))) AS dropped
FROM p
