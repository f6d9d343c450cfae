WITH monthly AS (
    SELECT start_station_id AS station_id, make_date(year, month, 1) AS valid_from, start_station_name AS station_name
    FROM trips
    WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
    GROUP BY start_station_id, year, month, start_station_name
    QUALIFY row_number() OVER (PARTITION BY start_station_id, year, month ORDER BY count(*) DESC, start_station_name) = 1
), renamings AS (
    SELECT * FROM monthly
    QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id, (row_number() OVER in_time)::INT AS version_no, station_name, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM renamings
WINDOW in_time AS (PARTITION BY station_id ORDER BY valid_from)
