"""File load statuses and summary logging for jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("spokehouse")

# Load statuses for a file, or for one month of a file. Errors in the file itself have separate statuses.
LOADED = "loaded"
ADDED = "added"
ALREADY_LOADED = "already_loaded"
SUPERSEDED = "superseded"
BAD_NAME = "bad_name"
NOT_FOUND = "not_found"
NO_ROWS = "no_rows"

_ROUTINE_STATUSES = (LOADED, ADDED, ALREADY_LOADED, SUPERSEDED)


def log_outcomes(
    job_name: str, report: DataFrame, file_col: str = "object_key"
) -> None:
    """Log one line per ``status`` in the report, at INFO for routine statuses and WARNING otherwise."""
    summary = report.groupBy("status").agg(F.count("*"), F.min(file_col))
    for status, count, example in sorted(summary.collect()):
        level = logging.INFO if status in _ROUTINE_STATUSES else logging.WARNING
        log.log(level, "%s: %d %s, such as %r", job_name, count, status, example)
