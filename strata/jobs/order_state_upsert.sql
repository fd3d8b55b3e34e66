WITH l AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landing_date DESC) AS rn FROM order_feed)
    WHERE rn = 1
),
v AS (SELECT order_id, count(DISTINCT landing_date) AS versions FROM order_feed GROUP BY order_id)
SELECT l.order_id, customer_id, order_date, order_status, channel, total_amount,
       landing_date AS last_landing_date, versions
FROM l JOIN v USING (order_id)
