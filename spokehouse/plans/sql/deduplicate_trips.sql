SELECT *, count(*) OVER (PARTITION BY feed, ride_id) AS copies
FROM trips
WHERE NOT starts_with(ride_id, 'legacy_')
QUALIFY row_number() OVER (
    PARTITION BY feed, ride_id
    ORDER BY
        year, month, ended_at DESC NULLS LAST, rideable_type, started_at, start_station_name, start_station_id,
        end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
) = 1
UNION ALL
SELECT *, count(*) FROM trips WHERE ride_id IS NULL OR starts_with(ride_id, 'legacy_') GROUP BY ALL
