-- uses: staged
WITH rev AS (SELECT customer_id, sum(line_rev) AS rev FROM stg_done_lines GROUP BY customer_id),
cnt AS (SELECT customer_id, count(*) AS n FROM stg_orders WHERE order_status = 'completed' GROUP BY customer_id),
base AS (
    SELECT c.customer_segment, cnt.n, rev.rev
    FROM stg_customers c LEFT JOIN cnt USING (customer_id) LEFT JOIN rev USING (customer_id)
),
per AS (
    SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE n > 0) AS buyers,
           coalesce(sum(n), 0) AS orders, coalesce(sum(rev), 0) AS revenue
    FROM base GROUP BY customer_segment
)
SELECT customer_segment, customers, buyers, orders / customers AS avg_orders,
       CAST(round(revenue, 2) AS DECIMAL(15,2)) AS total_revenue, CAST(((CAST((revenue) * 1000000 AS HUGEINT) * 2 + (customers) * 10000) // (2 * (customers) * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(12,2)) AS avg_revenue
FROM per
