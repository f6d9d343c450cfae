"""Skew-resistant many-to-one joins against lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from spokehouse.sources.scratch import materialise, materialise_with_metrics

# Session config keys: the broadcast size threshold, and the target number of rows per salt for a hot key.
BROADCAST_BYTES_CONF = "spark.spokehouse.broadcastBytes"
ROWS_PER_SALT_CONF = "spark.spokehouse.rowsPerSalt"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_SALT = 500_000

# Maximum number of hot keys to track, at 12 bytes each. Any key beyond this limit has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return a conservative (high) estimate of a row's size in a broadcast hash table."""
    terms = [str(32 + 16 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return F.expr(" + ".join(terms))


def _find_hot_keys(keys_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Estimate the number of ``_salts`` per hot ``_key``. Sampling error affects only partition balance."""
    fraction = min(1.0, 100 / rows_per_salt)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).cast("int")
    salt_counts = (
        keys_df.sample(fraction, seed=0).groupBy("_key").agg(num_salts.alias("_salts"))
    )
    return materialise(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


class LookupTable:
    """A materialised table with one row per join key, which selects a join strategy based on its size.

    Small tables are broadcast to avoid a shuffle. Larger tables use a salted sort-merge join: the rows of each hot key
    are spread across several tasks, and its lookup row is replicated for each salt.

    Only rows matching ``where`` are measured and joined. The unfiltered table is available as ``stored``.
    """

    def __init__(
        self, table: DataFrame, keys: list[str], where: Column | None = None
    ) -> None:
        where = F.lit(True) if where is None else where
        size_bytes = F.sum(F.when(where, _estimate_row_bytes(table.schema)))
        self.stored, metrics = materialise_with_metrics(
            table, rows=F.count_if(where), size=size_bytes
        )
        self.keys, self.table = keys, self.stored.filter(where)
        self.row_count: int = metrics["rows"]
        self.is_broadcast = (metrics["size"] or 0) <= self._setting(
            BROADCAST_BYTES_CONF, _DEFAULT_BROADCAST_BYTES
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join: return all rows of ``df`` with the lookup columns added, null for unmatched keys."""
        return self._join(df, "left")

    def match(self, df: DataFrame) -> DataFrame:
        """Inner join: return the matching rows of ``df`` with the lookup columns added."""
        return self._join(df, "inner")

    def keep(self, df: DataFrame) -> DataFrame:
        """Left semi join: return the rows of ``df`` whose key is in the lookup table."""
        return self._join(df, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Left anti join: return the rows of ``df`` whose key is not in the lookup table."""
        return self._join(df, "left_anti") if self.row_count else df

    def _setting(self, key: str, default: int) -> int:
        return int(self.table.sparkSession.conf.get(key, str(default)))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)

        key_hash = F.xxhash64(*self.keys)
        hot_keys = _find_hot_keys(
            df.select(key_hash.alias("_key")),
            self._setting(ROWS_PER_SALT_CONF, _DEFAULT_ROWS_PER_SALT),
        )

        def with_salt_counts(side: DataFrame) -> DataFrame:
            return (
                side.withColumn("_key", key_hash)
                .join(F.broadcast(hot_keys), "_key", "left")
                .fillna({"_salts": 1})
            )

        # Salt by input partition id: unlike a random salt, it is stable on task retry, and it still spreads duplicates.
        salted_df = with_salt_counts(df).withColumn(
            "_salt", F.spark_partition_id() % F.col("_salts")
        )
        replicated_df = with_salt_counts(self.table).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        replicated_df = replicated_df.drop("_key", "_salts").hint("merge")
        return (
            salted_df.drop("_key", "_salts")
            .join(replicated_df, [*self.keys, "_salt"], how)
            .drop("_salt")
        )
