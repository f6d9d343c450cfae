"""Trip reports. Rows are not deduplicated, and "month" means the partition month unless stated otherwise."""
