WITH per AS (
    SELECT 'customer_id' AS column_name, count(customer_id) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'customer_name' AS column_name, count(customer_name) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'email' AS column_name, count(email) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'phone' AS column_name, count(phone) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'country' AS column_name, count(country) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'signup_date' AS column_name, count(signup_date) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'customer_segment' AS column_name, count(customer_segment) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'landing_date' AS column_name, count(landing_date) AS filled, count(*) AS n FROM customer_feed
    UNION ALL
    SELECT 'source_file' AS column_name, count(source_file) AS filled, count(*) AS n FROM customer_feed
)
SELECT column_name, CASE WHEN n > 0 THEN filled / n END AS completeness,
       coalesce(CASE WHEN n > 0 THEN filled / n END >= 0.95, false) AS passed
FROM per
