"""Row-level updates to a month-partitioned table. Only the affected partitions are rewritten, in one atomic commit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable
from spokehouse.schema import FEED_MONTH_KEY
from spokehouse.sources.scratch import materialise_with_metrics
from spokehouse.sources.table import Table, WriteId, collect_month_indexes


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def _get_affected_partitions(df: DataFrame, table: Table) -> list[int]:
    return df.agg(F.collect_set(table.part())).first()[0]


def replace_feed_months(table: Table, feed_months: DataFrame, df: DataFrame) -> None:
    """Overwrite the given feed-months with ``df``, preserving other feeds' rows for the same months."""
    targets = LookupTable(feed_months.select(FEED_MONTH_KEY), FEED_MONTH_KEY)
    existing = (
        table.read(collect_month_indexes(targets.table))
        .select(FEED_MONTH_KEY)
        .distinct()
    )
    partitions = _get_affected_partitions(targets.keep(existing), table)
    table.replace_parts(
        targets.exclude(table.read_parts(partitions)).unionByName(
            df, allowMissingColumns=True
        ),
        partitions,
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: list[str],
    version_cols: Sequence[str] = (),
    write_id: WriteId | None = None,
) -> DataFrame:
    """Upsert ``changes``, replacing all rows with a matching key in any partition, and return the replaced keys.

    ``changes`` must have one row per key and is read several times. With ``version_cols``, a change is ignored unless
    it is newer than the existing row. Only partitions with replaced rows are rewritten; the others are appended to.
    """
    row_version = F.struct(*version_cols) if version_cols else F.lit(None).cast("int")
    incoming = LookupTable(changes.select(*keys, row_version.alias("offered")), keys)
    is_outdated = F.coalesce(row_version < F.col("offered"), F.lit(True)).alias(
        "outdated"
    )
    existing = table.read()
    if not incoming.is_broadcast:
        # The first key column, the feed, has low cardinality. Pre-filtering on it keeps most rows out of the shuffle.
        existing = LookupTable(
            incoming.table.select(keys[0]).distinct(), keys[:1]
        ).keep(existing)
    matches = (
        incoming.match(existing)
        .select(*keys, table.part().alias("part"), is_outdated)
        .distinct()
    )
    matches, metrics = materialise_with_metrics(
        matches,
        parts=F.collect_set(F.when(F.col("outdated"), F.col("part"))),
        ignored=F.count_if(~F.col("outdated")),
    )

    output_df = (
        changes.join(matches.filter("NOT outdated"), keys, "left_anti")
        if metrics["ignored"]
        else changes
    )
    replaced_keys = matches.filter("outdated").select(keys).distinct()
    if metrics["parts"]:
        unchanged_df = LookupTable(replaced_keys, keys).exclude(
            table.read_parts(metrics["parts"])
        )
        output_df = unchanged_df.unionByName(output_df, allowMissingColumns=True)
    table.replace_parts(output_df, metrics["parts"], write_id)
    return replaced_keys


def increment_counts(
    table: Table, increments: DataFrame, counts: Sequence[str], write_id: WriteId
) -> None:
    """Add to the ``counts`` columns of a table whose other columns form its key, once per ``write_id``."""
    if table.has_applied(write_id):
        return
    partitions = _get_affected_partitions(increments, table)
    keys = [name for name in table.schema.names if name not in counts]
    combined_df = table.read_parts(partitions).unionByName(increments)
    totals = combined_df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    table.replace_parts(totals, partitions, write_id, distinct=True)
