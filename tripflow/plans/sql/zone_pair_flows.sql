SELECT pickup_zone, dropoff_zone, count(*) AS trips, ROUND_MEAN(trip_distance) AS avg_trip_distance,
       ROUND_MEAN(fare_amount) AS avg_fare
FROM gold GROUP BY 1, 2
