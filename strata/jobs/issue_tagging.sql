WITH t AS (
    SELECT customer_id, landing_date,
           concat_ws(',',
               CASE WHEN customer_name IS NULL THEN 'NULL_NAME' END,
               CASE WHEN NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) THEN 'BAD_EMAIL' END,
               CASE WHEN country IS NULL THEN 'NULL_COUNTRY' END,
               CASE WHEN NOT coalesce(customer_segment IN ('Premium', 'Standard', 'Basic'), false) THEN 'BAD_SEGMENT' END,
               CASE WHEN signup_date IS NULL THEN 'NULL_SIGNUP' END) AS codes
    FROM customer_feed
)
SELECT customer_id, landing_date, CASE WHEN codes = '' THEN 'VALID' ELSE codes END AS issues FROM t
