-- uses: staged
WITH l AS (SELECT p.category, d.line_rev FROM stg_done_lines d JOIN stg_products p USING (product_id)),
r AS (SELECT category, line_rev, percent_rank() OVER (PARTITION BY category ORDER BY line_rev) AS pr FROM l)
SELECT category,
       avg(CAST(line_rev AS DOUBLE)) FILTER (WHERE pr <= 0.25) AS mean_upto_25,
       avg(CAST(line_rev AS DOUBLE)) FILTER (WHERE pr <= 0.5) AS mean_upto_50,
       avg(CAST(line_rev AS DOUBLE)) FILTER (WHERE pr <= 0.75) AS mean_upto_75
FROM r GROUP BY category
