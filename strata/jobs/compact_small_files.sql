SELECT strftime(landing_date, '%Y-%m') AS landing_month, count(*) AS row_count FROM order_line_feed GROUP BY 1
