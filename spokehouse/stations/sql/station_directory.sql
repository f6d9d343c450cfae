WITH sightings (station_id, name, seen, lat, lng, usable, departs) AS (
    SELECT start_station_id, start_station_name, started_at, start_lat, start_lng, start_usable, true FROM ${described_trips}
    UNION ALL
    SELECT end_station_id, end_station_name, ended_at, end_lat, end_lng, end_usable, false FROM ${described_trips}
)
SELECT
    station_id, first(name ORDER BY named DESC, name) AS station_name,
    avg(lat) FILTER (usable) AS lat, avg(lng) FILTER (usable) AS lng, min(seen) AS first_seen, max(seen) AS last_seen,
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
FROM (SELECT *, count(name) OVER (PARTITION BY station_id, name) AS named FROM sightings)
WHERE station_id IS NOT NULL
GROUP BY station_id
