, features AS (
    SELECT pickup_hour, pu_location_id, pickup_zone, count(*) AS taxi_demand, CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day
    FROM gold GROUP BY pickup_hour, pu_location_id, pickup_zone, pickup_borough
)
SELECT pickup_zone, hour_of_day, count(*) AS samples, avg(taxi_demand) AS average, min(taxi_demand) AS minimum,
       max(taxi_demand) AS maximum
FROM features GROUP BY 1, 2
