-- The mean usable start point of each station.
SELECT start_station_id AS station_id, avg(start_lat) AS lat, avg(start_lng) AS lng
FROM ${described_trips}
WHERE start_station_id IS NOT NULL AND start_usable
GROUP BY ALL
