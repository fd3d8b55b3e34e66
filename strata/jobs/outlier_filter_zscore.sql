WITH s AS (SELECT avg(CAST(salary AS DOUBLE)) AS m, stddev_samp(CAST(salary AS DOUBLE)) AS sd FROM employees)
SELECT employee_id, salary FROM employees, s
WHERE salary IS NOT NULL AND sd > 0 AND abs((salary - m) / sd) < 1.5
