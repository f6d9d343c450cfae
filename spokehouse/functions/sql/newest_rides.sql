-- The newest delivered version of each ride.
SELECT * EXCLUDE (named_year, named_month)
FROM ${valid_modern_records}
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, ride_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
