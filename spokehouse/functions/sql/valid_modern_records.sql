-- The typed modern rows with two valid times, under the month in which they start.
SELECT * EXCLUDE (origin, raw_start, raw_end), year(started_at)::INT AS year, month(started_at)::INT AS month
FROM ${delivered_records}
WHERE origin = 'modern' AND started_at IS NOT NULL AND ended_at IS NOT NULL
