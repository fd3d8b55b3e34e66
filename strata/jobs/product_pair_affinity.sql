-- uses: staged
WITH b AS (SELECT DISTINCT order_id, product_id FROM stg_done_lines),
oa AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b2, count(*) AS po
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY x.product_id, y.product_id HAVING count(*) >= 3
)
SELECT a AS product_a, b2 AS product_b, po AS pair_orders, oa.n AS orders_a, po / oa.n AS confidence
FROM pairs JOIN oa ON oa.product_id = pairs.a
