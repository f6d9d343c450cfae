SELECT
    year, month, make_date(year, month, 1) AS month_start,
    avg(band_us) / 1e6 AS avg_duration_sec, avg(band_us) / 1e6 / 60 AS avg_duration_min
FROM ${described_trips}
WHERE band_us IS NOT NULL
GROUP BY year, month
