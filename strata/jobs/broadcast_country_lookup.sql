-- uses: staged
SELECT customer_id, country,
       CASE WHEN country IN ('USA', 'Canada', 'Mexico', 'Brazil', 'Chile') THEN 'Americas'
            WHEN country IN ('UK', 'Germany', 'France', 'Spain', 'Italy', 'Poland', 'Sweden', 'Norway') THEN 'Europe'
            WHEN country IN ('Vietnam', 'Japan', 'India', 'Korea', 'Australia') THEN 'Asia-Pacific'
            WHEN country IN ('Nigeria', 'Egypt') THEN 'Africa'
            ELSE 'Unknown' END AS region
FROM stg_customers
