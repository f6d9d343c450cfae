-- Legacy and modern rows as typed records, with what their file's name says. No row is dropped.
WITH raw AS (
    SELECT 'modern' AS origin, * FROM modern_rows
    UNION ALL BY NAME
    SELECT
        'legacy' AS origin, source_file, line_no, received_at, start_date AS started_at, end_date AS ended_at,
        start_station AS start_station_name, start_station_number AS start_station_id,
        end_station AS end_station_name, end_station_number AS end_station_id, member_type AS member_casual
    FROM legacy_rows
), parsed AS (
    SELECT
        *,
        regexp_extract(source_file, '[^/]*$') AS base_name,
        [
            CASE WHEN cell NOT IN (
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN cell END
            FOR cell IN [
                ride_id, rideable_type, start_station_name, start_station_id, end_station_name, end_station_id, member_casual
            ]
        ] AS texts,
        [
            CASE WHEN regexp_full_match(cell, '(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
                THEN try_cast(regexp_replace(cell, '^(\d+)/(\d+)/(\d+)', '\3-\1-\2') AS TIMESTAMP)
            END
            FOR cell IN [started_at, ended_at]
        ] AS times,
        [
            CASE WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [start_lat, start_lng, end_lat, end_lng]
        ] AS numbers
    FROM raw
)
SELECT
    texts[1] AS ride_id,
    texts[2] AS rideable_type,
    CASE WHEN year(times[1]) BETWEEN 1678 AND 2261 THEN times[1] END AS started_at,
    CASE WHEN year(times[2]) BETWEEN 1678 AND 2261 THEN times[2] END AS ended_at,
    texts[3] AS start_station_name,
    regexp_replace(texts[4], '^(\d+)\.0$', '\1') AS start_station_id,
    texts[5] AS end_station_name,
    regexp_replace(texts[6], '^(\d+)\.0$', '\1') AS end_station_id,
    numbers[1] AS start_lat, numbers[2] AS start_lng, numbers[3] AS end_lat, numbers[4] AS end_lng,
    texts[7] AS member_casual,
    origin, source_file, line_no, received_at, parsed.started_at AS raw_start, parsed.ended_at AS raw_end,
    CASE WHEN len(string_split(base_name, '-')) > 2 THEN lower(string_split(base_name, '-')[2]) ELSE '' END AS feed,
    CASE WHEN regexp_matches(lower(base_name), '^\d{4}(0[1-9]|1[0-2])-[^-]*-tripdata') THEN base_name[1:4]::INT END AS named_year,
    CASE WHEN named_year IS NOT NULL THEN base_name[5:6]::INT END AS named_month
FROM parsed
