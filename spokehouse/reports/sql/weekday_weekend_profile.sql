WITH hours AS (
    SELECT
        year(started_at)::INT AS start_year, if(isodow(started_at) > 5, 'weekend', 'weekday') AS day_type,
        hour(started_at)::INT AS start_hour, rider_type, count(*) AS total_trips, avg(band_us) / 1e6 / 60 AS avg_duration_min
    FROM ${described_trips}
    WHERE started_at IS NOT NULL AND rider_type IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT start_year, if(isodow(day) > 5, 'weekend', 'weekday') AS day_type, count(*) AS days
    FROM (
        SELECT start_year, unnest(generate_series(make_date(start_year, 1, 1), make_date(start_year, 12, 31), INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT start_year FROM hours)
    )
    GROUP BY ALL
)
SELECT start_year, day_type, start_hour, rider_type, total_trips, total_trips / days AS trips_per_day, avg_duration_min
FROM hours JOIN calendar USING (start_year, day_type)
