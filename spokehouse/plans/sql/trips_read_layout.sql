SELECT
    year, month, member_casual, count(*) AS total_trips,
    min(started_at) AS first_start, max(started_at) AS last_start, min(ended_at) AS first_end, max(ended_at) AS last_end
FROM trips
GROUP BY ALL
