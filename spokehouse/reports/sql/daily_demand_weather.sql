WITH series AS (
    SELECT feed, trip_date, coalesce(counted, 0) AS total_trips
    FROM (
        SELECT feed, unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY))::DATE AS trip_date
        FROM trips GROUP BY feed
    )
    LEFT JOIN (SELECT feed, started_at::DATE AS trip_date, count(*) AS counted FROM trips GROUP BY ALL) USING (feed, trip_date)
)
SELECT
    series.*,
    lag(total_trips, 7) OVER in_time AS trips_week_before,
    avg(total_trips::DOUBLE) OVER (in_time ROWS 6 PRECEDING) AS mean_7_days,
    temp_c, precip_mm, wind_kph
FROM series LEFT JOIN daily_weather ON weather_date = trip_date
WINDOW in_time AS (PARTITION BY feed ORDER BY trip_date)
