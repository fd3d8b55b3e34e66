-- uses: staged
WITH v AS (
    SELECT total_amount AS amount, row_number() OVER (ORDER BY total_amount) - 1 AS i FROM stg_orders
),
h AS (SELECT 0.25 * (count(*) - 1) AS h1, 0.75 * (count(*) - 1) AS h3 FROM v),
q AS (
    SELECT (SELECT amount FROM v WHERE i = floor(h1)) + (h1 - floor(h1))
               * ((SELECT amount FROM v WHERE i = ceil(h1)) - (SELECT amount FROM v WHERE i = floor(h1))) AS q1,
           (SELECT amount FROM v WHERE i = floor(h3)) + (h3 - floor(h3))
               * ((SELECT amount FROM v WHERE i = ceil(h3)) - (SELECT amount FROM v WHERE i = floor(h3))) AS q3
    FROM h
),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT order_id, total_amount FROM stg_orders, f WHERE total_amount >= lo AND total_amount <= hi
