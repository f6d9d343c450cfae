"""Map a file's headers to the columns of the unified schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_sql_string_list
from spokehouse.schema import RECORD_COLUMNS

# Builds the SQL predicate that tests whether the header in ``name`` matches a target column.
HeaderRule = Callable[[str], str]
# Accepted headers for each target column.
Aliases = Mapping[str, Sequence[str]]

# The header used for each target column in exports until March 2020.
LEGACY_HEADERS = {
    "started_at": "Start date",
    "ended_at": "End date",
    "start_station_name": "Start station",
    "start_station_id": "Start station number",
    "end_station_name": "End station",
    "end_station_id": "End station number",
    "member_casual": "Member type",
}

EXACT_ALIASES = {
    name: (name, LEGACY_HEADERS[name]) if name in LEGACY_HEADERS else (name,)
    for name in RECORD_COLUMNS
}


def make_alias_rule(aliases: Aliases) -> HeaderRule:
    """Build a rule that matches headers equal to one of a target's aliases. Unlisted targets use ``EXACT_ALIASES``."""
    if invalid_columns := [
        name
        for name, headers in aliases.items()
        if name not in EXACT_ALIASES or isinstance(headers, str)
    ]:
        raise ValueError(
            f"aliases are lists of headers for columns of the trips table, unlike those for {invalid_columns}"
        )
    return (
        lambda target: f"name IN ({to_sql_string_list(aliases.get(target, EXACT_ALIASES[target]))})"
    )


def exact_headers(target: str) -> str:
    """Return a SQL predicate for headers that exactly equal the target's name or legacy header."""
    return f"name IN ('{target}', '{LEGACY_HEADERS.get(target, target)}')"


def loose_headers(target: str) -> str:
    """Return a SQL predicate for headers that contain the target's name or legacy header, ignoring case.

    ``Start station number`` contains ``Start station``, so station name targets explicitly exclude station numbers.
    Targets without a legacy header have had no schema drift and are matched exactly.
    """
    if target not in LEGACY_HEADERS:
        return exact_headers(target)
    predicate = f"name RLIKE '(?i){target}|{LEGACY_HEADERS[target]}'"
    return (
        f"{predicate} AND name NOT RLIKE '(?i)station number'"
        if target.endswith("_station_name")
        else predicate
    )


def find_header_positions(header_col: str, rule: HeaderRule) -> Column:
    """Return a struct with the position of each record column's first match in the ``header_col`` array.

    Positions are 1-based, as in ``element_at``, and are null where no header matches.
    """
    position_exprs = (
        f"nullifzero(int(array_position(transform({header_col}, name -> {rule(target)}), true))) AS {target}"
        for target in RECORD_COLUMNS
    )
    return F.expr(f"struct({', '.join(position_exprs)})")
