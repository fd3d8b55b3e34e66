-- uses: staged
SELECT 'raw' AS layer, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids,
       count(DISTINCT email) AS distinct_emails, count(*) FILTER (WHERE customer_name IS NULL) AS null_names
FROM customer_feed
UNION ALL
SELECT 'staging', count(*), count(DISTINCT customer_id), count(DISTINCT email),
       count(*) FILTER (WHERE customer_name IS NULL)
FROM stg_customers
