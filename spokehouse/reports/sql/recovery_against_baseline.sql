WITH months AS (
    SELECT year, month, rider_type, count(*) AS total_trips, avg(band_us) AS mean_us
    FROM ${described_trips}
    WHERE rider_type IN ('member', 'casual')
    GROUP BY ALL
)
SELECT
    later.year, later.month, later.rider_type, later.total_trips, baseline.total_trips AS baseline_trips,
    later.total_trips / baseline.total_trips AS trips_ratio, later.mean_us / baseline.mean_us AS duration_ratio
FROM months AS later
LEFT JOIN months AS baseline ON baseline.year = 2019 AND baseline.month = later.month AND baseline.rider_type = later.rider_type
WHERE later.year >= 2020
