-- uses: staged
WITH per AS (
    SELECT customer_id, min(order_date) AS f, max(order_date) AS l, count(*) AS n, sum(total_amount) AS rev
    FROM stg_orders WHERE order_status = 'completed' GROUP BY customer_id
)
SELECT customer_id, f AS first_order_date, l AS last_order_date,
       CAST(date_diff('day', f, l) AS INTEGER) AS lifetime_days, n AS order_count,
       CAST(rev AS DECIMAL(20,2)) AS revenue,
       CASE WHEN n > 1 THEN date_diff('day', f, l) / (n - 1) END AS avg_gap_days,
       CASE WHEN n > 1 THEN CAST(l + CAST(round(date_diff('day', f, l) / (n - 1)) AS INTEGER) AS DATE) END AS next_order_date
FROM per
