WITH v AS (
    SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS i FROM employee_sales WHERE amount IS NOT NULL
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
SELECT sale_id, amount,
       CASE WHEN amount IS NULL THEN NULL ELSE amount < lo OR amount > hi END AS is_outlier,
       CASE WHEN amount < lo THEN CAST(round(lo, 2) AS DECIMAL(12,2))
            WHEN amount > hi THEN CAST(round(hi, 2) AS DECIMAL(12,2)) ELSE amount END AS amount_capped
FROM employee_sales, f
