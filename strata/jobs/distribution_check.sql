-- uses: staged
WITH s AS (SELECT avg(CAST(total_amount AS DOUBLE)) AS m, stddev_samp(CAST(total_amount AS DOUBLE)) AS sd FROM stg_orders)
SELECT m AS actual_mean, sd AS actual_std, abs(m - 4000.0) / 4000.0 AS mean_deviation, abs(sd - 2700.0) / 2700.0 AS std_deviation,
       coalesce(abs(m - 4000.0) / 4000.0 <= 0.1 AND abs(sd - 2700.0) / 2700.0 <= 0.1, false) AS passed
FROM s
