SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS trip_month, pickup_zone,
       count(*) AS monthly_demand
FROM gold GROUP BY 1, 2
