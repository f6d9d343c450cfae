SELECT year, month, season, count(*) AS total_trips, count(band_us) AS band_trips, avg(band_us) / 1e6 / 60 AS avg_duration_min
FROM ${described_trips}
GROUP BY ALL
