SELECT customer_name AS raw_name,
       lower(trim(regexp_replace(customer_name, '\s+', ' ', 'g'))) AS standardized,
       array_to_string(list_transform(
           string_split(trim(regexp_replace(customer_name, '\s+', ' ', 'g')), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS capitalized
FROM (SELECT DISTINCT customer_name FROM customer_feed WHERE customer_name IS NOT NULL)
