WITH RECURSIVE walk(employee_id, level, top_manager_id, chain) AS (
    SELECT employee_id, 1, employee_id, CAST(employee_id AS VARCHAR) FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, w.level + 1, w.top_manager_id, w.chain || ' > ' || CAST(e.employee_id AS VARCHAR)
    FROM employees e JOIN walk w ON e.manager_id = w.employee_id
    WHERE w.level < 100
)
SELECT employee_id, CAST(level AS INTEGER) AS level, top_manager_id, chain FROM walk
