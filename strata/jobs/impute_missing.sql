WITH v AS (
    SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS i FROM employee_sales WHERE amount IS NOT NULL
),
h AS (SELECT 0.5 * (count(*) - 1) AS h FROM v),
med AS (
    SELECT (SELECT amount FROM v WHERE i = floor(h)) + (h - floor(h))
               * ((SELECT amount FROM v WHERE i = ceil(h)) - (SELECT amount FROM v WHERE i = floor(h))) AS med
    FROM h
),
st AS (SELECT sum(amount) AS s, count(amount) AS n FROM employee_sales),
st2 AS (
    SELECT CAST(((CAST(s * 100 AS HUGEINT) * 2 + n) // (2 * n))::DECIMAL(18,0) * 0.01 AS DECIMAL(12,2)) AS mean_v,
           (SELECT CAST(round(med, 2) AS DECIMAL(12,2)) FROM med) AS med_v
    FROM st
)
SELECT sale_id, employee_id, amount,
       coalesce(amount, CAST(0 AS DECIMAL(12,2))) AS amount_constant,
       coalesce(amount, (SELECT mean_v FROM st2)) AS amount_mean,
       coalesce(amount, (SELECT med_v FROM st2)) AS amount_median,
       coalesce(amount, last_value(amount IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY sale_date, sale_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS amount_forward,
       coalesce(amount, first_value(amount IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY sale_date, sale_id
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS amount_backward
FROM employee_sales
