-- uses: staged
WITH o AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(*) AS total_orders
    FROM stg_orders WHERE order_status = 'completed'
    GROUP BY customer_id
),
i AS (
    SELECT customer_id, sum(quantity) AS total_items, sum(line_rev) AS revenue
    FROM stg_done_lines GROUP BY customer_id
),
j AS (
    SELECT c.customer_id, c.customer_name, c.customer_segment, o.first_order_date, o.last_order_date,
           coalesce(o.total_orders, 0) AS total_orders,
           CAST(coalesce(i.total_items, 0) AS BIGINT) AS total_items,
           CAST(round(coalesce(i.revenue, 0), 2) AS DECIMAL(15,2)) AS total_revenue
    FROM stg_customers c LEFT JOIN o USING (customer_id) LEFT JOIN i USING (customer_id)
)
SELECT customer_id, customer_name, customer_segment, first_order_date, last_order_date, total_orders,
       total_items, total_revenue,
       CAST(((CAST(total_revenue * 100 AS HUGEINT) * 2 + greatest(total_orders, 1))
             // (2 * greatest(total_orders, 1)))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       CAST(date_diff('day', first_order_date, DATE '2026-01-01') AS INTEGER) AS days_since_first_order,
       CAST(date_diff('day', last_order_date, DATE '2026-01-01') AS INTEGER) AS days_since_last_order
FROM j
