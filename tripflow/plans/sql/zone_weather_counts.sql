SELECT z.zone, w.coco, count(*) AS total_trips
FROM trips_s t
JOIN zones_s z ON t.pu_location_id = z.location_id
JOIN weather_s w ON w.year = year(t.tpep_pickup_datetime) AND w.month = month(t.tpep_pickup_datetime)
                AND w.day = day(t.tpep_pickup_datetime) AND w.hour = hour(t.tpep_pickup_datetime)
GROUP BY 1, 2
