SELECT
    source_file,
    count(*) - count(gap) AS unstated,
    count(*) FILTER (gap <= 1) AS agreeing,
    count(*) FILTER (gap BETWEEN 3599 AND 3601) AS clock_changed,
    count(gap) - agreeing - clock_changed AS contradicting,
    max(gap) AS largest_gap_sec
FROM (
    SELECT source_file, abs(stated - (epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS gap
    FROM ${delivered_records}
    JOIN (
        SELECT DISTINCT source_file, line_no, try_cast(regexp_extract(duration, '^-?\d+$') AS DOUBLE) AS stated
        FROM legacy_rows
    ) USING (source_file, line_no)
    WHERE origin = 'legacy' AND started_at IS NOT NULL AND ended_at IS NOT NULL
)
GROUP BY source_file
