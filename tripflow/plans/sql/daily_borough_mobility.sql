SELECT CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS day, pickup_borough, count(*) AS total_trips,
       ROUND_MEAN(trip_distance) AS avg_trip_distance, ROUND_MEAN(fare_amount) AS avg_fare,
       ROUND_MEAN(passenger_count) AS avg_passengers
FROM gold GROUP BY 1, 2
