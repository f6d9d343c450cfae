WITH winners AS (
    SELECT feed, named_year AS year, named_month AS month, source_file, count(*) AS new_rows
    FROM ${valid_modern_records}
    WHERE named_year IS NOT NULL
    GROUP BY feed, named_year, named_month, source_file
    QUALIFY row_number() OVER (PARTITION BY feed, named_year, named_month ORDER BY max(received_at) DESC, source_file DESC) = 1
)
SELECT
    feed, year, month,
    CASE WHEN new_rows IS NULL THEN 'kept' WHEN old_rows IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
    source_file, coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, old_rows) AS rows_after
FROM (SELECT feed, year, month, count(*) AS old_rows FROM trips GROUP BY ALL)
FULL JOIN winners USING (feed, year, month)
