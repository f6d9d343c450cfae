SELECT
    source_file,
    count(*) FILTER (is_valid AND NOT is_loaded) AS accepted_rows,
    count(*) FILTER (is_valid AND is_loaded) AS late_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows
FROM (
    SELECT source_file, started_at IS NOT NULL AND ended_at IS NOT NULL AS is_valid, loaded.feed IS NOT NULL AS is_loaded
    FROM ${delivered_records} AS delivered
    LEFT JOIN (SELECT DISTINCT feed, year, month FROM trips) AS loaded
        ON loaded.feed = delivered.feed AND loaded.year = year(started_at) AND loaded.month = month(started_at)
    WHERE origin = 'modern'
)
GROUP BY source_file
