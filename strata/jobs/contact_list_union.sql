-- uses: staged
SELECT DISTINCT * FROM (
    SELECT customer_id, customer_name, email, country, 'customers' AS source FROM stg_customers
    UNION ALL
    SELECT customer_id, customer_name, email, country, 'baskets' AS source FROM basket_feed
)
