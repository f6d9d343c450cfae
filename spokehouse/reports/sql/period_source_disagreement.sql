SELECT
    year, month, year(started_at)::INT AS start_year, month(started_at)::INT AS start_month, count(*) AS total_trips,
    date_diff('month', started_at::DATE, make_date(year, month, 1))::INT AS months_late,
    season <> start_season AS season_differs
FROM ${described_trips}
WHERE year(started_at) <> year OR month(started_at) <> month
GROUP BY ALL
