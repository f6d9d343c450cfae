WITH profile AS (
    SELECT {'data_type': typeof(any_value(COLUMNS(*))), 'total_trips': count(*), 'null_rows': count(*) - count(COLUMNS(*))}
    FROM trips
)
SELECT
    column_name,
    CASE facts.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    facts.total_trips,
    facts.null_rows
FROM (UNPIVOT profile ON COLUMNS(*) INTO NAME column_name VALUE facts)
