, hourly AS (
    SELECT pickup_hour, count(*) AS n, max(air_quality_measurement) AS m FROM gold GROUP BY pickup_hour
)
SELECT CASE WHEN m < 10 THEN 'Good' WHEN m < 25 THEN 'Moderate' ELSE 'Poor' END AS air_quality_category,
       format('{:,.2f}', avg(n)) AS avg_hourly_demand
FROM hourly GROUP BY 1
