WITH l AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landing_date DESC) AS rn FROM customer_feed)
    WHERE rn = 1
),
v AS (
    SELECT customer_id, min(landing_date) AS first_landing_date, max(landing_date) AS last_landing_date,
           count(DISTINCT landing_date) AS versions
    FROM customer_feed GROUP BY customer_id
)
SELECT l.customer_id, customer_name, email, phone, country, signup_date, customer_segment,
       first_landing_date, last_landing_date, versions
FROM l JOIN v USING (customer_id)
