WITH delivered AS (
    SELECT * REPLACE (named_year AS year, named_month AS month) FROM ${valid_modern_records} WHERE named_year IS NOT NULL
), winners AS (
    SELECT feed, year, month, source_file FROM delivered SEMI JOIN trips USING (feed, year, month)
    QUALIFY row_number() OVER (PARTITION BY feed, year, month ORDER BY received_at DESC, source_file DESC) = 1
), sides AS (
    SELECT *, true AS is_stored FROM trips SEMI JOIN winners USING (feed, year, month)
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM delivered SEMI JOIN winners USING (source_file)
), rides AS (
    SELECT
        feed, year, month, ride_id, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS file_rows,
        [
            CASE WHEN list_sort(list(DISTINCT rideable_type) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT rideable_type) FILTER (NOT is_stored)) THEN 'rideable_type' END,
            CASE WHEN list_sort(list(DISTINCT started_at) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT started_at) FILTER (NOT is_stored)) THEN 'started_at' END,
            CASE WHEN list_sort(list(DISTINCT ended_at) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT ended_at) FILTER (NOT is_stored)) THEN 'ended_at' END,
            CASE WHEN list_sort(list(DISTINCT start_station_name) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT start_station_name) FILTER (NOT is_stored)) THEN 'start_station_name' END,
            CASE WHEN list_sort(list(DISTINCT start_station_id) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT start_station_id) FILTER (NOT is_stored)) THEN 'start_station_id' END,
            CASE WHEN list_sort(list(DISTINCT end_station_name) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT end_station_name) FILTER (NOT is_stored)) THEN 'end_station_name' END,
            CASE WHEN list_sort(list(DISTINCT end_station_id) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT end_station_id) FILTER (NOT is_stored)) THEN 'end_station_id' END,
            CASE WHEN list_sort(list(DISTINCT start_lat) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT start_lat) FILTER (NOT is_stored)) THEN 'start_lat' END,
            CASE WHEN list_sort(list(DISTINCT start_lng) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT start_lng) FILTER (NOT is_stored)) THEN 'start_lng' END,
            CASE WHEN list_sort(list(DISTINCT end_lat) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT end_lat) FILTER (NOT is_stored)) THEN 'end_lat' END,
            CASE WHEN list_sort(list(DISTINCT end_lng) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT end_lng) FILTER (NOT is_stored)) THEN 'end_lng' END,
            CASE WHEN list_sort(list(DISTINCT member_casual) FILTER (is_stored))
                IS DISTINCT FROM list_sort(list(DISTINCT member_casual) FILTER (NOT is_stored)) THEN 'member_casual' END
        ] AS differing
    FROM sides GROUP BY 1, 2, 3, 4
)
SELECT
    * EXCLUDE (differing),
    list_filter(differing, lambda name: name IS NOT NULL AND ride_id IS NOT NULL AND stored_rows * file_rows > 0) AS changed_columns,
    CASE WHEN ride_id IS NULL THEN 'no_id' WHEN stored_rows = 0 THEN 'added' WHEN file_rows = 0 THEN 'withdrawn'
         WHEN list_count(differing) > 0 THEN 'corrected' ELSE 'unchanged' END AS outcome
FROM rides
