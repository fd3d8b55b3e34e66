WITH o AS (
    SELECT order_id,
           arg_min(lower(trim(order_status)), (landing_date, source_file)) AS first_status,
           arg_max(lower(trim(order_status)), (landing_date, source_file)) AS last_status,
           arg_min(channel, (landing_date, source_file)) AS channel,
           arg_min(order_date, (landing_date, source_file)) AS order_date
    FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
),
p AS (SELECT * FROM o WHERE first_status = 'pending' AND order_date IS NOT NULL),
g AS (
    SELECT channel, strftime(order_date, '%Y-%m') AS order_month, count(*) AS first_pending,
           count(*) FILTER (WHERE last_status = 'completed') AS ended_completed,
           count(*) FILTER (WHERE last_status = 'cancelled') AS ended_cancelled,
           count(*) FILTER (WHERE last_status = 'returned') AS ended_returned,
           count(*) FILTER (WHERE last_status = 'pending') AS still_pending
    FROM p GROUP BY 1, 2
)
SELECT *, CAST(((CAST(ended_completed AS HUGEINT) * 20000 + first_pending) // (2 * first_pending))::DECIMAL(18,0)
              * 0.01 AS DECIMAL(5,2)) AS completion_pct
FROM g
