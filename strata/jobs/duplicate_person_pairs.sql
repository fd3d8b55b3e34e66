-- uses: staged
WITH p AS (
    SELECT customer_id, lower(trim(regexp_replace(customer_name, '\s+', ' ', 'g'))) AS name, country
    FROM stg_customers
)
SELECT a.customer_id AS customer_id_1, b.customer_id AS customer_id_2, a.name, a.country
FROM p a JOIN p b ON a.name = b.name AND a.country = b.country AND a.customer_id < b.customer_id
