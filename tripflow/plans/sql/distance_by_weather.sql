SELECT coco, ROUND_MEAN(trip_distance) AS avg_trip_distance FROM gold GROUP BY coco
