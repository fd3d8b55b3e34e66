-- uses: staged
SELECT customer_id, email, split_part(email, '@', 1) AS username, split_part(email, '@', 2) AS domain,
       left(split_part(email, '@', 1), 1) || '***@' || split_part(email, '@', 2) AS masked
FROM stg_customers
