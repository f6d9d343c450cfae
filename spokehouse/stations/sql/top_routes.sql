SELECT
    year, rider_type,
    row_number() OVER (PARTITION BY year, rider_type ORDER BY count(*) DESC, start_station_id, end_station_id)::INT AS route_rank,
    start_station_id, end_station_id, count(*) AS total_trips, avg(band_us) / 1e6 / 60 AS avg_duration_min
FROM ${described_trips}
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND rider_type IN ('member', 'casual')
GROUP BY year, rider_type, start_station_id, end_station_id
QUALIFY route_rank <= 10
