SELECT
    CASE WHEN started_at < '2020-01-01' THEN 'before' WHEN started_at < '2022-01-01' THEN 'during' ELSE 'after' END AS phase,
    count(*) AS total_trips,
    count(*) / count(DISTINCT date_trunc('month', started_at)) AS trips_per_month,
    avg(band_us) / 1e6 / 60 AS avg_duration_min,
    count(*) FILTER (rider_type = 'casual') / count(*) AS casual_share
FROM ${described_trips}
WHERE started_at IS NOT NULL
GROUP BY phase
