WITH m AS (SELECT DISTINCT date_trunc('month', order_date) AS month FROM order_feed),
closed AS (
    SELECT month, o.order_id, max_by(struct_pack(d := order_date, s := order_status, a := total_amount), landing_date) AS r
    FROM m JOIN order_feed o ON o.landing_date <= last_day(m.month) GROUP BY 1, 2
),
now AS (
    SELECT order_id, max_by(struct_pack(d := order_date, s := order_status, a := total_amount), landing_date) AS r
    FROM order_feed GROUP BY 1
),
c AS (
    SELECT month, count(*) AS n, coalesce(sum(r.a), 0) AS revenue FROM closed
    WHERE date_trunc('month', r.d) = month AND r.s = 'completed' GROUP BY 1
),
t AS (
    SELECT date_trunc('month', r.d) AS month, count(*) AS n, coalesce(sum(r.a), 0) AS revenue FROM now
    WHERE r.s = 'completed' GROUP BY 1
)
SELECT strftime(month, '%Y-%m') AS order_month, coalesce(c.n, 0), coalesce(c.revenue, 0), coalesce(t.n, 0), coalesce(t.revenue, 0),
       coalesce(t.revenue, 0) - coalesce(c.revenue, 0)
FROM c FULL JOIN t USING (month)
