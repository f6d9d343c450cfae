SELECT
    ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
    if(start_filled, origin_lat, start_lat) AS start_lat, if(start_filled, origin_lng, start_lng) AS start_lng,
    if(end_filled, target_lat, end_lat) AS end_lat, if(end_filled, target_lng, end_lng) AS end_lng,
    member_casual, year, month, feed, start_filled, end_filled
FROM (
    SELECT *, NOT start_usable AND origin_id IS NOT NULL AS start_filled, NOT end_usable AND target_id IS NOT NULL AS end_filled
    FROM ${described_trips}
    LEFT JOIN ${station_positions} AS origin (origin_id, origin_lat, origin_lng) ON origin_id = start_station_id
    LEFT JOIN ${station_positions} AS target (target_id, target_lat, target_lng) ON target_id = end_station_id
)
