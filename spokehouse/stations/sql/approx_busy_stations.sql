SELECT year, start_station_id AS station_id, count(*) AS departures, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_departures
FROM trips
WHERE start_station_id IS NOT NULL
GROUP BY year, start_station_id
QUALIFY departures >= 0.01 * year_departures
