SELECT pickup_hour, pu_location_id, pickup_zone, pickup_borough, count(*) AS taxi_demand,
       max(temp) AS temp, max(rhum) AS rhum, max(prcp) AS prcp, max(coco) AS coco,
       max(air_quality_measurement) AS air_quality_measurement, max(air_quality_aqi) AS air_quality_aqi,
       CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day, CAST(dayofweek(pickup_hour) + 1 AS INTEGER) AS day_of_week,
       CAST(month(pickup_hour) AS INTEGER) AS month
FROM gold GROUP BY pickup_hour, pu_location_id, pickup_zone, pickup_borough
