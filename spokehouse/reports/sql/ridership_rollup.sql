SELECT
    grouping(year, season, rider_type)::INT AS rolled_up, year, season, rider_type,
    count(*) AS total_trips, avg(band_us) / 1e6 / 60 AS avg_duration_min
FROM ${described_trips}
GROUP BY CUBE (year, season, rider_type)
HAVING count(*) > 0
