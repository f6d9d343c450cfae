SELECT
    if(origin = 'legacy', 'legacy_' || (place - 1), ride_id) AS ride_id,
    rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual, named_year AS year, named_month AS month, feed, source_file, line_no
FROM (SELECT *, dense_rank() OVER (PARTITION BY origin, source_file ORDER BY line_no) AS place FROM ${delivered_records})
WHERE named_year IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
