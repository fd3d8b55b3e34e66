WITH f AS (
    SELECT [nullif(trim(x, '"'), '') FOR x IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS v
    FROM employee_csv_lines WHERE line_no > 1 AND line <> ''
),
g AS (
    SELECT v, try_cast(v[5] AS INTEGER) AS salary, CAST(try_strptime(v[7], '%Y-%m-%d') AS DATE) AS hired FROM f
    WHERE len(v) = 7 AND regexp_full_match(v[1], '[+-]?\d+')
      AND (v[5] IS NULL OR regexp_full_match(v[5], '[+-]?\d+')) AND (v[6] IS NULL OR regexp_full_match(v[6], '[+-]?\d+'))
      AND (v[7] IS NULL OR (regexp_full_match(v[7], '\d{4}-\d{2}-\d{2}') AND try_strptime(v[7], '%Y-%m-%d') IS NOT NULL))
)
SELECT v[4] AS department, count(*) AS headcount, sum(salary) AS total_salary,
       (CAST(floor((2 * 100 * sum(salary) + count(*)) / (2 * count(*))) AS BIGINT) / 100)::DECIMAL(12,2) AS mean_salary, min(hired) AS first_hire_date
FROM g WHERE v[4] IS NOT NULL AND salary IS NOT NULL AND len(list_filter(v, lambda x: x IS NOT NULL)) >= 5
GROUP BY 1
