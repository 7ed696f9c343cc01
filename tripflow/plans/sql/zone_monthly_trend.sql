, counts AS (
    SELECT pickup_zone, CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS trip_month, count(*) AS monthly_demand
    FROM gold GROUP BY 1, 2
)
SELECT pickup_zone, trip_month, monthly_demand,
       lag(monthly_demand) OVER (PARTITION BY pickup_zone ORDER BY trip_month) AS prev_month_demand,
       monthly_demand - lag(monthly_demand) OVER (PARTITION BY pickup_zone ORDER BY trip_month) AS net_change
FROM counts
