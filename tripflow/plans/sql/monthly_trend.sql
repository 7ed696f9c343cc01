, counts AS (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month, count(*) AS total_trips
    FROM gold
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
    GROUP BY 1
)
SELECT total_trips, month, lag(total_trips) OVER (ORDER BY month) AS prev_month_trips,
       total_trips - lag(total_trips) OVER (ORDER BY month) AS net_change
FROM counts ORDER BY month
