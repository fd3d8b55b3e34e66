-- uses: staged
WITH per_day AS (
    SELECT order_date,
           count(DISTINCT order_id) AS total_orders,
           sum(quantity) AS total_items,
           sum(line_rev) AS revenue,
           count(DISTINCT customer_id) AS total_customers
    FROM stg_done_lines
    GROUP BY order_date
)
SELECT order_date, total_orders, CAST(total_items AS BIGINT) AS total_items,
       CAST(round(revenue, 2) AS DECIMAL(15,2)) AS total_revenue,
       total_customers,
       CAST(((CAST(revenue * 1000000 AS HUGEINT) * 2 + total_orders * 10000)
             // (2 * total_orders * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM per_day
