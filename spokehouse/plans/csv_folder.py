"""Load a folder of uncompressed CSV files with varying column names and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.headers import loose_headers
from spokehouse.functions.labels import rider_type
from spokehouse.functions.names import feed_of
from spokehouse.functions.periods import year_month_from_time
from spokehouse.operators.joins import LookupTable
from spokehouse.outcomes import ALREADY_LOADED, LOADED, log_outcomes
from spokehouse.plans.staging import stage_files
from spokehouse.sources.files import list_files
from spokehouse.sources.table import collect_month_indexes
from spokehouse.sources.trip_table import TripTable


def load_csv_folder(csv_dir: str, table: TripTable) -> DataFrame:
    """Append every file in ``csv_dir``, matching each file's header loosely. No month is skipped.

    Records are stored under their start month, with normalised rider labels. Files already in the table are skipped,
    so the load is idempotent. Returns one row per file: ``file_name``, ``status``, ``rows_added`` and
    ``rows_dropped``.
    """
    with stage_files(
        list_files(table.spark, csv_dir),
        loose_headers,
        zipped=False,
        synthetic_ids=True,
    ) as staged:
        records = staged.records.withColumns(year_month_from_time())
        loaded_files = (
            table.read(collect_month_indexes(records))
            .select("source_file", F.lit(ALREADY_LOADED).alias("earlier"))
            .distinct()
        )
        is_new = F.isnull("earlier").cast("long")
        files = (
            staged.file_totals()
            .join(loaded_files, "source_file", "left")
            .select(
                "source_file",
                feed_of("source_file").alias("feed"),
                F.coalesce("earlier", "fault", F.lit(LOADED)).alias("status"),
                (is_new * F.col("valid_rows")).alias("rows_added"),
                (is_new * F.col("invalid_rows")).alias("rows_dropped"),
            )
        )
        files_to_load = LookupTable(
            files, ["source_file"], where=F.col("rows_added") > 0
        )
        table.append(
            files_to_load.match(records).withColumn("member_casual", rider_type())
        )
    report = files_to_load.stored.withColumnRenamed("source_file", "file_name").drop(
        "feed"
    )
    log_outcomes("CSV load", report, "file_name")
    return report
