-- uses: staged
WITH b AS (
    SELECT o.*, c.country FROM stg_orders o JOIN stg_customers c USING (customer_id)
    WHERE o.order_status = 'completed'
)
SELECT CAST(grouping(country, channel) AS INTEGER) AS grouping_id, country, channel, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM b GROUP BY CUBE (country, channel)
