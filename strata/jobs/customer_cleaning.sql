WITH t AS (
    SELECT employee_id,
           nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), NULL) AS name0,
           lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
           upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country,
           age, salary, department, hire_date
    FROM employees
),
n AS (
    SELECT *, array_to_string(list_transform(string_split(name0, ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name
    FROM t
),
s AS (SELECT CAST(trunc(avg(age)) AS INTEGER) AS am, CAST(trunc(avg(salary)) AS BIGINT) AS sm FROM employees),
mc AS (SELECT country AS v FROM t WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
f AS (
    SELECT employee_id, coalesce(name, 'Unknown') AS name, coalesce(email, 'no-email@example.com') AS email,
           coalesce(age, (SELECT am FROM s)) AS age, coalesce(country, (SELECT v FROM mc)) AS country,
           coalesce(salary, (SELECT sm FROM s)) AS salary, department, hire_date
    FROM n
)
SELECT employee_id, name, email,
       CAST(CASE WHEN age < 0 THEN 0 WHEN age > 120 THEN 120 ELSE age END AS INTEGER) AS age,
       country, CASE WHEN salary < 0 THEN 0 ELSE salary END AS salary, department, hire_date
FROM f
