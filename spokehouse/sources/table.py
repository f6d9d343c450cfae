"""Parquet tables with atomic commits: data files are written first and committed afterwards.

A plain append exposes its files one by one, so a job that fails midway leaves a partial month that looks loaded. Here
each write goes to its own directory, ``data/batch=<name>``, and is visible only once a new snapshot in the commit log,
``_ledger``, lists it. Writes never modify or delete a data file, so a DataFrame read before a write stays valid.

Rows are overwritten by *part*: one hash bucket of feeds within one month. This keeps rewrites small for small changes.

A table supports a single writer. If two writes overlap, the second to commit raises ``FileExistsError``; but if both
commit at the same instant, stores without an exclusive rename, such as S3, let one overwrite the other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.periods import month_index
from spokehouse.operators.partitioning import ROWS_PER_TASK, partition_by_month
from spokehouse.schema import STRING, struct
from spokehouse.session import preserve_shuffle_parallelism
from spokehouse.sources import paths

# Small batches are compacted into one when more than this many accumulate, as happens with streaming writes.
SMALL_BATCHES = 16

_BASE = "base"
_BUCKETS = 32
_MONTH_INDEX = "year * 12 + month - 1"


class WriteId(NamedTuple):
    """Idempotency key made of a writer and a sequence number, used to skip replayed writes."""

    writer: str
    number: int


@dataclass
class _Snapshot:
    """Table metadata at one version."""

    columns: str
    version: int = 0
    buckets: int = 1
    # Path of an existing Parquet dataset that the table was initialised from.
    base: str | None = None
    # The parts and row count of each batch at write time.
    batches: dict[str, list[int]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    # The parts of each batch, or of the base dataset, that a later batch has superseded.
    replaced: dict[str, list[int]] = field(default_factory=dict)
    # The batches that were sorted for data skipping.
    arranged: list[str] = field(default_factory=list)
    # The last committed sequence number of each writer.
    progress: dict[str, int] = field(default_factory=dict)

    def sources(self) -> list[str]:
        return [*self.batches, _BASE] if self.base else [*self.batches]

    def drop(self, sources: Collection[str]) -> None:
        self.base = None if _BASE in sources else self.base
        self.arranged = [name for name in self.arranged if name not in sources]
        for by_source, name in product(
            (self.batches, self.rows, self.replaced), sources
        ):
            by_source.pop(name, None)

    def retire(self, parts: Collection[int]) -> None:
        for name in self.sources():
            replaced_parts = {*self.replaced.get(name, ()), *parts}
            if replaced_parts := replaced_parts.intersection(
                self.batches.get(name, replaced_parts)
            ):
                self.replaced[name] = sorted(replaced_parts)
        self.drop(
            [
                name
                for name, written_parts in self.batches.items()
                if self.replaced.get(name) == written_parts
            ]
        )


def _build_in_predicate(expression: str, values: Collection[int]) -> str:
    return (
        f"{expression} IN ({', '.join(str(int(value)) for value in values)})"
        if values
        else "false"
    )


def collect_month_indexes(df: DataFrame) -> list[int]:
    """Collect the sorted distinct month indexes of ``year`` and ``month``. The calendar bounds the result size."""
    return sorted(df.agg(F.collect_set(month_index())).first()[0])


class Table:
    """A versioned Parquet table, partitioned by ``year`` and ``month`` if ``monthly`` is set.

    Each month is hash-bucketed into parts on the ``bucket_by`` column, if the schema contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        monthly: bool = False,
        bucket_by: str = "feed",
    ) -> None:
        self.spark = spark
        self.path = paths.qualify_literal_path(spark, path)
        self.schema = schema
        self._partition_columns = ["year", "month"] if monthly else []
        self._bucket_by = bucket_by if monthly and bucket_by in schema.names else None
        self._stored_schema = schema
        self._version = 0
        self._own_batches: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._latest().version > 0

    def create(self, base: str | None = None) -> Self:
        """Create the table if it does not exist.

        ``base`` is the path of a Parquet dataset that provides the initial rows. It is read in place, not copied.
        """
        if not (snapshot := self._latest()).version:
            snapshot.base = (
                paths.qualify_literal_path(self.spark, base) if base else None
            )
            self._publish(snapshot)
        return self

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered by month index. A table that doesn't exist reads as empty."""
        df = self._scan()
        return (
            df
            if months is None
            else df.filter(_build_in_predicate(_MONTH_INDEX, months))
        ).selectExpr(*self.schema.names)

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether this write, or a later one from the same writer, has been committed."""
        return (
            write_id is not None
            and self._latest().progress.get(write_id.writer, -1) >= write_id.number
        )

    def append(
        self, df: DataFrame, write_id: WriteId | None = None, *, clustered: bool = False
    ) -> int:
        """Atomically append ``df`` without deduplicating and return the row count. Creates the table if needed.

        Set ``clustered`` to skip the shuffle when each input partition already contains only a few months.
        """
        return self._change(
            self._as_stored(df) if clustered else self._distribute(df), write_id
        )

    def replace(
        self,
        df: DataFrame,
        months: Collection[int] | None = None,
        write_id: WriteId | None = None,
        *,
        distinct: bool = False,
    ) -> int:
        """Atomically overwrite the given month indexes, or the whole table, and return the number of rows written.

        If the rows are ``distinct``, they are computed only once: adaptive execution can split large months by bytes.
        """
        snapshot = self._latest()
        if months is None:
            return self._change(
                self._distribute(df, distinct), write_id, sources=snapshot.sources()
            )
        if not self._partition_columns:
            raise ValueError(f"{self.path} is not partitioned by month")
        parts = [
            month * snapshot.buckets + bucket
            for month, bucket in product(months, range(snapshot.buckets))
        ]
        return self.replace_parts(df, parts, write_id, distinct=distinct)

    def part(self) -> Column:
        """Return an expression for each row's part id. The calendar bounds its cardinality."""
        return F.expr(self._part(self._latest()))

    def read_parts(self, parts: Collection[int]) -> DataFrame:
        """Read the committed rows of the given parts."""
        snapshot = self._latest()
        return self.read({part // snapshot.buckets for part in parts}).filter(
            _build_in_predicate(self._part(snapshot), parts)
        )

    def replace_parts(
        self,
        df: DataFrame,
        parts: Collection[int],
        write_id: WriteId | None = None,
        *,
        distinct: bool = False,
    ) -> int:
        """Overwrite the given parts, as in :meth:`replace`. Other parts of the same months are not rewritten."""
        return self._change(self._distribute(df, distinct), write_id, parts=parts)

    def compact(self) -> int:
        """Rewrite the table as one batch, dropping the superseded rows that reads otherwise have to filter out."""
        return self.replace(self.read())

    def free_replaced(self) -> None:
        """Delete unreferenced batches written by this instance. This invalidates earlier reads of those batches."""
        for batch_name in self._own_batches.difference(self._latest().batches):
            filesystem, location = paths.resolve(
                self.spark, self._batch_path(batch_name)
            )
            filesystem.delete(location, True)
            self._own_batches.remove(batch_name)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted batch directories. They are safe to delete while no job is running."""
        active_paths = set(map(self._batch_path, self._latest().batches))
        return [
            path
            for path in paths.list_entries(self.spark, f"{self.path}/data")
            if path not in active_paths
        ]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the storage schema, filling missing columns with null and dropping extra ones."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
        )

    def _distribute(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        conformed_df = self._as_stored(df)
        if not self._partition_columns:
            return conformed_df
        return (
            conformed_df.hint("rebalance", "year", "month")
            if distinct
            else partition_by_month(conformed_df)
        )

    def _part(self, snapshot: _Snapshot) -> str:
        if snapshot.buckets == 1:
            return _MONTH_INDEX if self._partition_columns else "int(NULL)"
        return f"({_MONTH_INDEX}) * {snapshot.buckets} + pmod(hash({self._bucket_by}), {snapshot.buckets})"

    def _scan(self, sources: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given sources (batches or the base dataset), defaulting to all of them."""
        snapshot = self._latest()
        sources = snapshot.sources() if sources is None else sources
        part_expr, scans = self._part(snapshot), []
        if _BASE in sources:
            base_df = self._as_stored(
                self.spark.read.schema(self.schema).parquet(snapshot.base)
            )
            scans.append(
                base_df.filter(
                    f"NOT {_build_in_predicate(part_expr, snapshot.replaced.get(_BASE, ()))}"
                )
            )
        if batch_names := [name for name in sources if name != _BASE]:
            reader = self.spark.read.schema(struct(self._stored_schema, batch=STRING))
            batches_df = reader.option("basePath", f"{self.path}/data").parquet(
                *map(self._batch_path, batch_names)
            )
            for name in snapshot.replaced.keys() & batch_names:
                active_months = {
                    part // snapshot.buckets
                    for part in set(snapshot.batches[name]).difference(
                        snapshot.replaced[name]
                    )
                }
                replaced_parts = [
                    part
                    for part in snapshot.replaced[name]
                    if part // snapshot.buckets in active_months
                ]
                batches_df = batches_df.filter(
                    f"batch != '{name}' OR {_build_in_predicate(_MONTH_INDEX, active_months)}"
                )
                batches_df = batches_df.filter(
                    f"batch != '{name}' OR NOT {_build_in_predicate(part_expr, replaced_parts)}"
                )
            scans.append(batches_df.drop("batch"))
        empty_df = self.spark.range(1).limit(0).select()
        return (
            reduce(DataFrame.unionByName, scans) if scans else self._as_stored(empty_df)
        )

    def _change(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        *,
        parts: Collection[int] = (),
        sources: Collection[str] = (),
        order: Sequence[str] = (),
    ) -> int:
        """Write a batch with each file sorted by ``order`` and commit it, replacing ``parts`` or whole ``sources``."""
        if self.has_applied(write_id):
            return 0
        snapshot = self._latest()
        original_json = json.dumps(vars(snapshot))
        batch_name = f"{snapshot.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        self._own_batches.add(batch_name)
        row_count, written_parts = self._write_batch(
            df, self._batch_path(batch_name), order
        )
        snapshot.drop(sources)
        snapshot.retire(parts)
        if row_count:
            snapshot.batches[batch_name], snapshot.rows[batch_name] = (
                written_parts,
                row_count,
            )
            snapshot.arranged += [batch_name] if order else []
        if write_id:
            snapshot.progress[write_id.writer] = write_id.number
        if snapshot.version == 0 or json.dumps(vars(snapshot)) != original_json:
            self._publish(snapshot)

        small_batches = [
            name
            for name, count in snapshot.rows.items()
            if count < ROWS_PER_TASK and name not in snapshot.arranged
        ]
        if len(small_batches) > SMALL_BATCHES:
            self._change(
                self._distribute(self._scan(small_batches)), sources=small_batches
            )
        return row_count

    def _write_batch(
        self, df: DataFrame, path: str, order: Sequence[str]
    ) -> tuple[int, list[int]]:
        observation = Observation()
        parts_json = F.to_json(F.collect_set(self.part()))
        df = df.observe(
            observation, F.count("*").alias("rows"), parts_json.alias("parts")
        )
        if self._partition_columns:
            # Preserve parallelism, since even a small write opens a file for every month.
            with preserve_shuffle_parallelism(self.spark):
                sorted_df = df.sortWithinPartitions(*self._partition_columns, *order)
                sorted_df.write.partitionBy(self._partition_columns).parquet(path)
        else:
            df.write.parquet(path)
        metrics = observation.get
        return metrics["rows"], sorted(json.loads(metrics["parts"]))

    def _batch_path(self, batch_name: str) -> str:
        return f"{self.path}/data/batch={batch_name}"

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/_ledger/{version:012d}.json"

    def _latest(self) -> _Snapshot:
        """Load the latest snapshot by exponential search from the last seen version. Versions are contiguous."""
        version, step = self._version, 1
        while step:
            found = paths.exists(self.spark, self._entry_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        self._version, expected_schema = version, self.schema.simpleString()
        if not version:
            return _Snapshot(
                expected_schema, buckets=_BUCKETS if self._bucket_by else 1
            )
        snapshot = _Snapshot(
            **json.loads(paths.read_text(self.spark, self._entry_path(version)))
        )
        if snapshot.columns != expected_schema:
            raise ValueError(
                f"{self.path} holds a table with other columns: {snapshot.columns}"
            )
        return snapshot

    def _publish(self, snapshot: _Snapshot) -> None:
        snapshot.version += 1
        paths.publish_text(
            self.spark, self._entry_path(snapshot.version), json.dumps(vars(snapshot))
        )
