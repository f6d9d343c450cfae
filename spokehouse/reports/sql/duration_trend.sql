SELECT
    rider_type, count(*) AS band_trips,
    CASE WHEN count(DISTINCT started_at) > 1 THEN regr_slope(in_minutes, in_years) END AS slope_min_per_year,
    CASE WHEN count(DISTINCT started_at) > 1 THEN regr_intercept(in_minutes, in_years) END AS intercept_min
FROM (
    SELECT
        *,
        band_us / 6e7 AS in_minutes,
        (epoch_us(started_at) - epoch_us(TIMESTAMP '2022-01-01')) / (365.25 * 86400e6) AS in_years
    FROM ${described_trips}
    WHERE band_us IS NOT NULL AND started_at >= '2022-01-01' AND rider_type IN ('member', 'casual')
)
GROUP BY rider_type
