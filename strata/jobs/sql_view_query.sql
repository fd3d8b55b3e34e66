-- uses: staged
SELECT strftime(o.order_date, '%Y-%m') AS year_month, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS amount
FROM stg_orders o JOIN stg_customers c USING (customer_id)
WHERE c.country = 'Germany' AND o.order_status = 'completed'
GROUP BY 1
