, counts AS (
    SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS peak_hour, count(*) AS n
    FROM gold GROUP BY 1, 2
)
SELECT peak_hour, day FROM counts
QUALIFY n = max(n) OVER (PARTITION BY day)
ORDER BY day, peak_hour
