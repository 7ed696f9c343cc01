, features AS (
    SELECT pickup_hour, pu_location_id, count(*) AS taxi_demand
    FROM gold GROUP BY pickup_hour, pu_location_id, pickup_zone, pickup_borough
)
SELECT pickup_hour, pu_location_id, taxi_demand,
       CASE WHEN pickup_hour >= TIMESTAMP '2024-06-01 00:00:00' THEN 'test'
            WHEN pickup_hour >= TIMESTAMP '2024-05-01 00:00:00' THEN 'validation' ELSE 'train' END AS split
FROM features
