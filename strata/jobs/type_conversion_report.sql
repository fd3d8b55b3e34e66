WITH d AS (
    SELECT string_split(line, ',') AS f FROM employee_csv_lines WHERE line_no > 1 AND line <> ''
),
v AS (
    SELECT f[5] AS salary, f[6] AS age, f[7] AS hire_date FROM d
),
k AS (
    SELECT 'salary' AS column_name, salary AS x,
           regexp_full_match(salary, '[+-]?\d+') AND try_cast(salary AS INTEGER) IS NOT NULL AS ok FROM v
    UNION ALL
    SELECT 'age', age, regexp_full_match(age, '[+-]?\d+') AND try_cast(age AS INTEGER) IS NOT NULL FROM v
    UNION ALL
    SELECT 'hire_date', hire_date,
           regexp_full_match(hire_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(hire_date, '%Y-%m-%d') IS NOT NULL FROM v
)
SELECT column_name,
       count(*) FILTER (WHERE coalesce(x, '') <> '' AND coalesce(ok, false)) AS converted,
       count(*) FILTER (WHERE coalesce(x, '') = '') AS empty,
       count(*) FILTER (WHERE coalesce(x, '') <> '' AND NOT coalesce(ok, false)) AS failed
FROM k GROUP BY column_name
