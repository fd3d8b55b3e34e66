-- uses: staged
WITH rev AS (SELECT customer_id, sum(line_rev) AS rev FROM stg_done_lines GROUP BY customer_id),
cnt AS (SELECT customer_id, count(*) AS n FROM stg_orders WHERE order_status = 'completed' GROUP BY customer_id),
base AS (
    SELECT strftime(c.signup_date, '%Y-%m') AS cohort, rev.rev, cnt.n
    FROM stg_customers c LEFT JOIN rev USING (customer_id) LEFT JOIN cnt USING (customer_id)
),
per AS (
    SELECT cohort, count(*) AS customers, coalesce(sum(rev), 0) AS revenue,
           count(*) FILTER (WHERE n >= 2) AS rep
    FROM base GROUP BY cohort
)
SELECT cohort, customers, CAST(round(revenue, 2) AS DECIMAL(15,2)) AS revenue,
       CAST(((CAST((revenue) * 1000000 AS HUGEINT) * 2 + (customers) * 10000) // (2 * (customers) * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(12,2)) AS revenue_per_customer,
       CAST(((CAST(rep AS HUGEINT) * 20000 + customers) // (2 * customers))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS repeat_pct
FROM per
