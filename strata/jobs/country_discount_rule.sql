-- uses: staged
WITH b AS (
    SELECT o.order_id, c.country, o.order_status, o.total_amount,
           CAST(CASE WHEN o.order_status <> 'completed' THEN 0.00 WHEN c.country = 'USA' THEN 0.15
                     WHEN c.country = 'UK' THEN 0.10 ELSE 0.05 END AS DECIMAL(3,2)) AS rate
    FROM stg_orders o JOIN stg_customers c USING (customer_id)
)
SELECT order_id, country, order_status, total_amount, rate AS discount_rate,
       CAST(round(total_amount * rate, 2) AS DECIMAL(10,2)) AS discount_amount,
       CAST(total_amount - CAST(round(total_amount * rate, 2) AS DECIMAL(10,2)) AS DECIMAL(11,2)) AS net_amount
FROM b
