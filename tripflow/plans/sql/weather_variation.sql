, hourly AS (
    SELECT pickup_zone, coco, pickup_hour, count(*) AS n FROM gold GROUP BY 1, 2, 3
), pairs AS (
    SELECT pickup_zone, coco, avg(n) AS a FROM hourly GROUP BY 1, 2 HAVING count(*) >= 30
), per_zone AS (
    SELECT pickup_zone, count(DISTINCT coco) AS distinct_weather_types, avg(a) AS m, min(a) AS lo, max(a) AS hi,
           stddev_samp(a) AS sd
    FROM pairs GROUP BY 1
)
SELECT pickup_zone, distinct_weather_types,
       -- Doubles are rounded through their shortest decimal text, halves away from zero.
       CAST(round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS baseline_avg_trips,
       CAST(round(CAST(CAST(lo AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min_weather_avg,
       CAST(round(CAST(CAST(hi AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max_weather_avg,
       CAST(round(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS weather_stddev,
       CAST(round(CAST(CAST(sd / m AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS weather_variation_score
FROM per_zone WHERE distinct_weather_types > 1
ORDER BY weather_variation_score DESC NULLS LAST, pickup_zone
