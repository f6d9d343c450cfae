WITH rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, feed, ride_id, end_lat, end_lng
    FROM ${described_trips}
    WHERE end_station_id IS NULL AND end_usable
), nearest AS (
    SELECT
        ride, station_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(lat - end_lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(end_lat)) * sin(radians(lng - end_lng) / 2) ^ 2
        ))) AS metres
    FROM rides JOIN ${station_positions} ON lat BETWEEN end_lat - 0.002 AND end_lat + 0.002
    WHERE metres <= 200
    QUALIFY row_number() OVER (PARTITION BY ride ORDER BY metres, station_id) = 1
)
SELECT feed, ride_id, end_lat, end_lng, station_id, round(metres)::INT AS distance_m
FROM rides LEFT JOIN nearest USING (ride)
