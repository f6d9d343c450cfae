SELECT
    year, month, count(*) AS total_trips, season, printf('%04d-%02d', year, month) AS year_month,
    make_date(year, month, 1) AS month_start, count(*) // 1000 AS trips_thousands
FROM ${described_trips}
GROUP BY year, month, season
