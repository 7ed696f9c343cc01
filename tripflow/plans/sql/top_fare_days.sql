, daily AS (
    SELECT CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS day, ROUND_MEAN(fare_amount) AS avg_fare
    FROM gold GROUP BY 1
)
SELECT day, avg_fare FROM daily ORDER BY avg_fare DESC NULLS LAST, day LIMIT 10
