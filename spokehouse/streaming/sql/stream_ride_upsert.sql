SELECT * EXCLUDE (feed, source_file, line_no, received_at), feed, source_file, line_no, received_at FROM ${newest_rides}
