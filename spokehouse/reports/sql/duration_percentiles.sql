SELECT
    season, rider_type, band_trips,
    sorted[ceil(band_trips * 0.25)::BIGINT] AS p25_sec, sorted[ceil(band_trips * 0.50)::BIGINT] AS median_sec,
    sorted[ceil(band_trips * 0.75)::BIGINT] AS p75_sec, sorted[ceil(band_trips * 0.95)::BIGINT] AS p95_sec
FROM (
    SELECT start_season AS season, rider_type, count(*) AS band_trips, list(band_us / 1e6 ORDER BY band_us) AS sorted
    FROM ${described_trips}
    WHERE band_us IS NOT NULL AND rider_type IS NOT NULL
    GROUP BY start_season, rider_type
)
