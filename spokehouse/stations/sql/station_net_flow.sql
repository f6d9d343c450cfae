SELECT *, (sum(net_flow) OVER (PARTITION BY station_id ORDER BY year, month))::BIGINT AS running_net_flow
FROM (
    SELECT
        station_id, year, month, coalesce(starts, 0) AS departures, coalesce(ends, 0) AS arrivals,
        arrivals - departures AS net_flow
    FROM (SELECT start_station_id AS station_id, year, month, count(*) AS starts FROM trips GROUP BY ALL)
    FULL JOIN (SELECT end_station_id AS station_id, year, month, count(*) AS ends FROM trips GROUP BY ALL)
        USING (station_id, year, month)
)
WHERE station_id IS NOT NULL
