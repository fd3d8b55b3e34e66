WITH per AS (
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count,
           CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_count, count(DISTINCT customer_name) AS distinct_count,
           CAST(min(customer_name) AS VARCHAR) AS min_value, CAST(max(customer_name) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_count,
           CAST(min(email) AS VARCHAR) AS min_value, CAST(max(email) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(DISTINCT phone) AS distinct_count,
           CAST(min(phone) AS VARCHAR) AS min_value, CAST(max(phone) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(DISTINCT country) AS distinct_count,
           CAST(min(country) AS VARCHAR) AS min_value, CAST(max(country) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS null_count, count(DISTINCT signup_date) AS distinct_count,
           CAST(min(signup_date) AS VARCHAR) AS min_value, CAST(max(signup_date) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'customer_segment' AS column_name, count(*) FILTER (WHERE customer_segment IS NULL) AS null_count, count(DISTINCT customer_segment) AS distinct_count,
           CAST(min(customer_segment) AS VARCHAR) AS min_value, CAST(max(customer_segment) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'landing_date' AS column_name, count(*) FILTER (WHERE landing_date IS NULL) AS null_count, count(DISTINCT landing_date) AS distinct_count,
           CAST(min(landing_date) AS VARCHAR) AS min_value, CAST(max(landing_date) AS VARCHAR) AS max_value FROM customer_feed
    UNION ALL
    SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(DISTINCT source_file) AS distinct_count,
           CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value FROM customer_feed
),
t AS (SELECT count(*) AS n, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS dup FROM customer_feed)
SELECT column_name, null_count,
       CAST(((CAST(null_count AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS null_pct,
       1 - null_count / n AS completeness, distinct_count, min_value, max_value, dup AS duplicate_rows
FROM per, t
