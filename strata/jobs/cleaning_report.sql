-- uses: staged
WITH n AS (
    SELECT (SELECT count(*) FROM customer_feed) AS n0,
           (SELECT count(*) FROM stg_c1) AS n1,
           (SELECT count(*) FROM stg_c1
            WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)) AS n3,
           (SELECT count(*) FROM stg_c2) AS n4,
           (SELECT count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE customer_segment IS NULL) FROM stg_c1
            WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)
              AND customer_name IS NOT NULL AND signup_date IS NOT NULL) AS filled,
           (SELECT count(*) FROM stg_customers) AS n6
),
s AS (
    SELECT 1 AS step_no, 'dedupe_id' AS step, n0 AS rows_in, n1 AS rows_out, 0 AS nulls_filled FROM n
    UNION ALL SELECT 2, 'normalize_name', n1, n1, 0 FROM n
    UNION ALL SELECT 3, 'drop_bad_email', n1, n3, 0 FROM n
    UNION ALL SELECT 4, 'drop_missing', n3, n4, 0 FROM n
    UNION ALL SELECT 5, 'fill_defaults', n4, n4, filled FROM n
    UNION ALL SELECT 6, 'dedupe_email', n4, n6, 0 FROM n
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(rows_in - rows_out AS BIGINT) AS removed, CAST(nulls_filled AS BIGINT) AS nulls_filled
FROM s
