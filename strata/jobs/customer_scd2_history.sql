WITH l AS (SELECT DISTINCT customer_id, country, customer_segment, landing_date FROM customer_profile_feed),
p AS (
    SELECT *, row_number() OVER w AS n, lag(country) OVER w AS country_before, lag(customer_segment) OVER w AS segment_before
    FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY landing_date)
),
v AS (
    SELECT * FROM p WHERE n = 1 OR country IS DISTINCT FROM country_before OR customer_segment IS DISTINCT FROM segment_before
),
e AS (SELECT *, lead(landing_date) OVER (PARTITION BY customer_id ORDER BY landing_date) AS valid_to FROM v)
SELECT customer_id, country, customer_segment, landing_date AS valid_from, valid_to, valid_to IS NULL AS is_current FROM e
