SELECT
    year, month, count(*) AS total_trips, count(*) FILTER (is_new) AS new_trips,
    count(*) FILTER (duration_us BETWEEN 60e6 AND 3600e6) AS band_trips,
    avg(duration_us::DOUBLE) FILTER (duration_us BETWEEN 60e6 AND 3600e6) / 1e6 AS avg_duration_sec
FROM (
    SELECT year, month, duration_us, false AS is_new FROM ${described_trips}
    UNION ALL
    SELECT year, month, epoch_us(ended_at) - epoch_us(started_at), true
    FROM ${valid_modern_records} ANTI JOIN trips USING (feed, year, month)
)
GROUP BY year, month
