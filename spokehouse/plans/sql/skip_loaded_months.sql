SELECT
    source_file, feed, year, month, incoming_rows,
    CASE WHEN held_rows > 0 THEN 'already_loaded' WHEN row_number() OVER arrival = 1 THEN 'added' ELSE 'superseded' END AS status,
    coalesce(held_rows, first_value(incoming_rows) OVER arrival) AS rows_after
FROM (
    SELECT source_file, feed, year, month, count(*) AS incoming_rows, min(received_at) AS first_received
    FROM ${valid_modern_records}
    GROUP BY ALL
)
LEFT JOIN (SELECT feed, year, month, count(*) AS held_rows FROM trips GROUP BY ALL) USING (feed, year, month)
WINDOW arrival AS (PARTITION BY feed, year, month ORDER BY first_received, source_file)
