-- uses: staged
WITH marked AS (
    SELECT *, row_number() OVER w AS n, lag(country) OVER w AS c0, lag(customer_segment) OVER w AS s0
    FROM (SELECT DISTINCT customer_id, country, customer_segment, landing_date FROM customer_profile_feed)
    WINDOW w AS (PARTITION BY customer_id ORDER BY landing_date)
),
history AS (
    SELECT customer_id, customer_segment, landing_date AS valid_from,
           lead(landing_date) OVER (PARTITION BY customer_id ORDER BY landing_date) AS valid_to
    FROM marked WHERE n = 1 OR country IS DISTINCT FROM c0 OR customer_segment IS DISTINCT FROM s0
)
SELECT strftime(o.order_date, '%Y-%m') AS order_month, h.customer_segment, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers, sum(o.total_amount) AS revenue
FROM stg_orders o LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
     AND (h.valid_to IS NULL OR o.order_date < h.valid_to)
WHERE o.order_status = 'completed'
GROUP BY 1, 2
