SELECT
    make_date(year, month, 1) AS year_month,
    nullif(count(*) FILTER (rider_type = 'casual'), 0) AS casual,
    nullif(count(*) FILTER (rider_type = 'member'), 0) AS member,
    nullif(count(*) FILTER (rider_type NOT IN ('casual', 'member')), 0) AS other_types
FROM ${described_trips}
WHERE member_casual IS NOT NULL
GROUP BY year, month
