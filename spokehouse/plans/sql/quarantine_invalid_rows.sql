SELECT
    origin, source_file, line_no, raw_start, raw_end,
    CASE WHEN if(started_at IS NULL, raw_start, raw_end) NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN 'invalid' ELSE 'missing' END || if(started_at IS NULL, '_start', '_end') AS reason
FROM ${delivered_records}
WHERE started_at IS NULL OR ended_at IS NULL
