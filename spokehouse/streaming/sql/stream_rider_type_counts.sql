SELECT
    started_at::DATE AS trip_date,
    regexp_replace(lower(member_casual), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS rider_type,
    count(DISTINCT (source_file, line_no)) AS total_trips
FROM ${valid_modern_records}
WHERE member_casual IS NOT NULL
GROUP BY ALL
