SELECT z.borough, count(*) AS count FROM trips_s t JOIN zones_s z ON t.pu_location_id = z.location_id GROUP BY 1
