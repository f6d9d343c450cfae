SELECT
    station_id, date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (gain = -1) AS departures, count(*) FILTER (gain = 1) AS arrivals, sum(gain)::BIGINT AS net_flow
FROM (
    SELECT start_station_id AS station_id, started_at AS moment, -1 AS gain FROM trips
    UNION ALL
    SELECT end_station_id, ended_at, 1 FROM trips
)
WHERE station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
