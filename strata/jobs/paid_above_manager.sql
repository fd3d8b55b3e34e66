SELECT e.employee_id, e.salary, e.manager_id, m.salary AS manager_salary
FROM employees e JOIN employees m ON m.employee_id = e.manager_id
WHERE e.salary IS NOT NULL AND m.salary IS NOT NULL AND e.salary > m.salary
