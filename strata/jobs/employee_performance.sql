WITH s AS (SELECT employee_id, count(*) AS n, sum(amount) AS r FROM employee_sales GROUP BY employee_id)
SELECT e.employee_id, e.name, e.department, m.name AS manager_name, coalesce(s.n, 0) AS sales,
       CAST(coalesce(s.r, 0) AS DECIMAL(22,2)) AS revenue
FROM employees e LEFT JOIN s ON s.employee_id = e.employee_id
LEFT JOIN employees m ON m.employee_id = e.manager_id
WHERE e.status = 'active'
