-- uses: staged
WITH d AS (SELECT * FROM stg_orders WHERE order_status = 'completed'),
cm AS (SELECT customer_id, sum(total_amount) AS cs, count(*) AS cn FROM d GROUP BY customer_id),
g AS (SELECT sum(total_amount) AS gs, count(*) AS gn FROM d)
SELECT d.order_id, d.customer_id, d.total_amount,
       CAST(((CAST(cs * 100 AS HUGEINT) * 2 + cn) // (2 * cn))::DECIMAL(18,0) * 0.01 AS DECIMAL(12,2)) AS customer_mean,
       CAST(((CAST(d.total_amount * 100 AS HUGEINT) * gn * 20000 + CAST(gs * 100 AS HUGEINT))
             // (2 * CAST(gs * 100 AS HUGEINT)))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS pct_of_global_mean,
       d.total_amount * cn > cs AS above_customer_mean
FROM d JOIN cm USING (customer_id) CROSS JOIN g
