SELECT z.borough, avg(t.fare_amount) AS avg_fare_amount
FROM trips_s t JOIN zones_s z ON t.pu_location_id = z.location_id GROUP BY 1
