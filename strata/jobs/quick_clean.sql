WITH d AS (SELECT DISTINCT * FROM employees),
med AS (SELECT CAST(trunc(median(age)) AS INTEGER) AS age_m, CAST(trunc(median(salary)) AS BIGINT) AS sal_m FROM d),
m_name AS (SELECT name AS v FROM d WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
m_email AS (SELECT email AS v FROM d WHERE email IS NOT NULL GROUP BY email ORDER BY count(*) DESC, email LIMIT 1),
m_dept AS (SELECT department AS v FROM d WHERE department IS NOT NULL GROUP BY department ORDER BY count(*) DESC, department LIMIT 1),
m_country AS (SELECT country AS v FROM d WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
m_status AS (SELECT status AS v FROM d WHERE status IS NOT NULL GROUP BY status ORDER BY count(*) DESC, status LIMIT 1)
SELECT employee_id,
       lower(trim(regexp_replace(coalesce(name, (SELECT v FROM m_name)), '\s+', ' ', 'g'))) AS name,
       coalesce(email, (SELECT v FROM m_email)) AS email,
       coalesce(age, (SELECT age_m FROM med)) AS age,
       lower(trim(regexp_replace(coalesce(department, (SELECT v FROM m_dept)), '\s+', ' ', 'g'))) AS department,
       coalesce(country, (SELECT v FROM m_country)) AS country,
       coalesce(salary, (SELECT sal_m FROM med)) AS salary,
       manager_id,
       coalesce(status, (SELECT v FROM m_status)) AS status,
       hire_date
FROM d
