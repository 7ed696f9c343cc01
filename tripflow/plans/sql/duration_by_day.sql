SELECT CAST(date_trunc('day', t.tpep_pickup_datetime) AS TIMESTAMP) AS date,
       avg(epoch(t.tpep_dropoff_datetime) - epoch(t.tpep_pickup_datetime)) AS avg_duration_sec
FROM trips_s t JOIN zones_s z ON t.pu_location_id = z.location_id GROUP BY 1
