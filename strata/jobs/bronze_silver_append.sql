WITH s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landing_date) AS rn FROM order_feed)
    WHERE rn = 1
)
SELECT customer_id, order_date, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY customer_id, order_date
