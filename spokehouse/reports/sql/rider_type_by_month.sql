SELECT year, month, rider_type, count(*) AS total_trips
FROM ${described_trips}
WHERE member_casual IS NOT NULL
GROUP BY ALL
