"""What the name of an export says about it. Exports are called ``YYYYMM-<feed>-tripdata.zip``."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_column, reused
from spokehouse.functions.labels import lower_unicode

# Extracts ``feed``, ``year`` and ``month`` from a column of object keys.
FileNameParser = Callable[[Column | str], dict[str, Column]]

# Case-insensitive prefix of an export's file name. Any suffix is ignored.
_FILE_MONTH_PATTERN = r"(?i)^(\d{4})(0[1-9]|1[0-2])-[^-]*-tripdata"
_STANDARD_ARCHIVE_PATTERN = _FILE_MONTH_PATTERN + r"\.zip"


def base_name(key: Column | str) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key, "/", -1)


def is_zip(key: Column | str) -> Column:
    """Check whether the key ends with ``.zip`` (case-sensitive)."""
    return to_column(key).endswith(".zip")


@reused
def feed_of(key: Column | str) -> Column:
    """Extract the lowercased text between the base name's first two hyphens, or an empty string if it has fewer."""
    return lower_unicode(F.regexp_extract(base_name(key), "^[^-]*-([^-]*)-", 1))


def _extract_year_month(key: Column | str, pattern: str) -> dict[str, Column]:
    file_name = base_name(key)
    return {
        "year": F.regexp_extract(file_name, pattern, 1).try_cast("int"),
        "month": F.regexp_extract(file_name, pattern, 2).try_cast("int"),
    }


def parse_feed_month(key: Column | str) -> dict[str, Column]:
    """Parse ``feed``, ``year`` and ``month`` from a file name with any suffix. Year and month are null if absent."""
    return {"feed": feed_of(key), **_extract_year_month(key, _FILE_MONTH_PATTERN)}


def parse_standard_feed_month(key: Column | str) -> dict[str, Column]:
    """Parse ``feed``, ``year`` and ``month`` from a standard archive name. All are null for any other name."""
    return {
        "feed": F.when(base_name(key).rlike(_STANDARD_ARCHIVE_PATTERN), feed_of(key)),
        **_extract_year_month(key, _STANDARD_ARCHIVE_PATTERN),
    }


def make_file_name_parser(pattern: str) -> FileNameParser:
    """Build a parser from a regex with the named groups ``(?P<feed>)``, ``(?P<year>)`` and ``(?P<month>)``.

    All three are null unless the entire base name matches and has a valid year and month. Use only regex syntax
    supported by both Python and Java.
    """
    group_indices = re.compile(pattern).groupindex
    if not group_indices.keys() >= {"feed", "year", "month"}:
        raise ValueError(
            f"a name pattern needs the groups feed, year and month: {pattern}"
        )
    anchored_pattern = r"^(?:" + re.sub(r"\(\?P<\w+>", "(", pattern) + r")\z"

    def parse_file_name(key: Column | str) -> dict[str, Column]:
        captures = {
            name: F.regexp_extract(base_name(key), anchored_pattern, index)
            for name, index in group_indices.items()
        }
        year_month = {
            name: captures[name].try_cast("int") for name in ("year", "month")
        }
        is_valid = year_month["year"].between(0, 9999) & year_month["month"].between(
            1, 12
        )
        return {
            name: F.when(is_valid, value)
            for name, value in {
                "feed": lower_unicode(captures["feed"]),
                **year_month,
            }.items()
        }

    return parse_file_name
