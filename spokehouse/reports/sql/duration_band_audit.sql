SELECT
    year, month,
    count(*) FILTER (duration_us IS NULL) AS no_time,
    count(*) FILTER (duration_us < 0) AS negative,
    count(*) FILTER (duration_us >= 0 AND duration_us < 60000000) AS too_short,
    count(band_us) AS in_band,
    count(*) FILTER (duration_us > 3600000000) AS too_long,
    avg(duration_us::DOUBLE) / 1e6 AS avg_all_sec,
    avg(band_us) / 1e6 AS avg_band_sec
FROM ${described_trips}
GROUP BY year, month
