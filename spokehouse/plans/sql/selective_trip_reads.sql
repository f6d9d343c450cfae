SELECT 'period' AS lookup, * FROM trips WHERE year = 2023 AND month = 7
UNION ALL
SELECT 'start_range', * FROM trips WHERE started_at >= '2021-06-24' AND started_at < '2021-07-01'
UNION ALL
SELECT 'end_range', * FROM trips WHERE ended_at >= '2024-12-30' AND ended_at < '2025-01-03'
UNION ALL
SELECT 'rider', * FROM trips WHERE member_casual = 'Unknown'
