-- The trips of each feed in every month from its first to its last.
SELECT feed, (step // 12)::INT AS year, (step % 12 + 1)::INT AS month, coalesce(counted, 0) AS total_trips
FROM (
    SELECT feed, unnest(generate_series(min(year * 12 + month - 1), max(year * 12 + month - 1))) AS step
    FROM trips GROUP BY feed
)
LEFT JOIN (SELECT feed, year * 12 + month - 1 AS step, count(*) AS counted FROM trips GROUP BY ALL) USING (feed, step)
