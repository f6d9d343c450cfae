WITH points AS (SELECT *, printf('%04d-%02d', year, month) AS x_label FROM ${described_trips})
SELECT 'monthly_bars' AS report, x_label, season AS series, count(*)::DOUBLE AS y_value FROM points GROUP BY ALL
UNION ALL
SELECT 'monthly_line', x_label, 'all', count(*) FROM points GROUP BY x_label
UNION ALL
SELECT 'season_duration', name, 'all', avg(band_us) / 1e6 / 60
FROM unnest(['Spring', 'Summer', 'Autumn', 'Winter']) AS seasons (name)
LEFT JOIN points ON start_season = name
GROUP BY name
UNION ALL
SELECT 'monthly_duration', x_label, 'all', avg(band_us) / 1e6 / 60 FROM points WHERE band_us IS NOT NULL GROUP BY x_label
UNION ALL
SELECT 'rider_types', x_label, rider_type, count(*) FROM points WHERE rider_type IS NOT NULL GROUP BY x_label, rider_type
