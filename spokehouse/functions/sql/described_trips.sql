-- Trips with their cleaned rider type, their seasons and their duration in microseconds.
SELECT
    *,
    regexp_replace(lower(member_casual), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS rider_type,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(started_at) % 12 // 3 + 1] AS start_season,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
    CASE WHEN duration_us BETWEEN 60000000 AND 3600000000 THEN duration_us::DOUBLE END AS band_us,
    coalesce(abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0), false) AS start_usable,
    coalesce(abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0), false) AS end_usable
FROM trips
