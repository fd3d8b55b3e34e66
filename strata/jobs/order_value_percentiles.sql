-- uses: staged
SELECT channel,
       CAST(quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS DOUBLE) AS p75, CAST(quantile_cont(CAST(total_amount AS DOUBLE), 0.95) AS DOUBLE) AS p95
FROM stg_orders GROUP BY channel
