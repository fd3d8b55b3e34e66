-- uses: staged
WITH per AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
           count(*) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
    FROM stg_orders WHERE order_status = 'completed' GROUP BY customer_id
),
scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days ASC, customer_id ASC) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary DESC, customer_id ASC) AS INTEGER) AS m_score
    FROM per
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored
