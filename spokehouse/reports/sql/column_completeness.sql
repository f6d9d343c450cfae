WITH profiles AS (
    SELECT
        year, count(*) AS total_trips,
        [count(COLUMNS(* EXCLUDE (year, month, feed))), count(DISTINCT COLUMNS(* EXCLUDE (year, month, feed)))]
    FROM trips
    GROUP BY year
)
SELECT
    year, column_name, total_trips, total_trips - counts[1] AS null_rows, counts[1] / total_trips AS filled_share,
    counts[2] AS distinct_values
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (year, total_trips)) INTO NAME column_name VALUE counts)
