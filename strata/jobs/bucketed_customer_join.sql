-- uses: staged
SELECT o.customer_id, c.country, count(*) AS order_count, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS order_total
FROM stg_orders o JOIN stg_customers c USING (customer_id)
WHERE o.order_status = 'completed'
GROUP BY o.customer_id, c.country
