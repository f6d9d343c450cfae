WITH changes AS MATERIALIZED (SELECT * EXCLUDE (source_file, line_no, received_at) FROM ${newest_rides})
SELECT *, 'kept' AS outcome FROM trips ANTI JOIN changes USING (feed, ride_id)
UNION ALL BY NAME
SELECT *, 'updated' AS outcome FROM changes SEMI JOIN trips USING (feed, ride_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM changes ANTI JOIN trips USING (feed, ride_id)
