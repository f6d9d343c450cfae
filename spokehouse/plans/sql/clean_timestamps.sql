SELECT
    origin, source_file, line_no, started_at, ended_at, year(started_at)::INT AS year, month(started_at)::INT AS month,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_sec
FROM ${delivered_records}
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
