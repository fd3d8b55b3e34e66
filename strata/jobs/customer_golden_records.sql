WITH RECURSIVE c AS (
    SELECT customer_id, max_by(struct_pack(customer_name, email, phone, country, customer_segment, signup_date), landing_date) AS r,
           max(landing_date) AS landed
    FROM customer_feed GROUP BY 1
),
k AS (
    SELECT *, nullif(trim(lower(regexp_replace(r.email, '\s+', ' ', 'g'))), '') AS e,
           nullif(trim(lower(regexp_replace(r.customer_name, '\s+', ' ', 'g'))), '') AS n,
           nullif(trim(lower(regexp_replace(r.country, '\s+', ' ', 'g'))), '') AS l FROM c
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b ON a.e = b.e
    UNION SELECT a.customer_id, b.customer_id FROM k a JOIN k b ON a.n = b.n AND a.l = b.l
),
reach AS (
    SELECT customer_id AS a, customer_id AS b FROM k
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
),
p AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY 1)
SELECT person_id, count(*) AS customer_count,
       first(r.customer_name ORDER BY landed DESC, customer_id) FILTER (WHERE r.customer_name IS NOT NULL),
       first(r.email ORDER BY landed DESC, customer_id) FILTER (WHERE r.email IS NOT NULL),
       first(r.phone ORDER BY landed DESC, customer_id) FILTER (WHERE r.phone IS NOT NULL),
       first(r.country ORDER BY landed DESC, customer_id) FILTER (WHERE r.country IS NOT NULL),
       first(r.customer_segment ORDER BY landed DESC, customer_id) FILTER (WHERE r.customer_segment IS NOT NULL),
       min(r.signup_date)
FROM k JOIN p USING (customer_id) GROUP BY 1
