-- uses: staged
SELECT customer_id, customer_name, email, country, signup_date, customer_segment FROM stg_customers
