SELECT coco, count(*) AS total_trips, ROUND_MEAN(trip_distance) AS avg_trip_distance, ROUND_MEAN(fare_amount) AS avg_fare
FROM gold WHERE coco IS NOT NULL GROUP BY coco ORDER BY total_trips DESC, coco
