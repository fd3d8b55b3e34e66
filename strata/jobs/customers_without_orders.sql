-- uses: staged
SELECT customer_id, signup_date, country FROM stg_customers
WHERE customer_id NOT IN (SELECT customer_id FROM stg_orders)
