"""Skew-tolerant many-to-one joins against lookup tables with one row per key."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cardsift.functions.parsing import column
from cardsift.operators import sieve, skew
from cardsift.sources.workspace import checkpoint

_SALT = "_salt"
_SALTS = "_salts"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, where `how` is left, inner, left_semi or left_anti.

    Broadcasts the lookup table if its estimated size is within the session's broadcast threshold;
    otherwise uses a shuffle join with hot keys salted. Estimating the size costs an extra scan, so
    pass a lookup table that is materialized or checkpointed.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return SaltedRows(df, on).join(lookup_df, how)


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    store: bool = False,
    count: int | None = None,
) -> DataFrame:
    """Run a left or left_semi `lookup_join`, shuffling only the rows that pass a Bloom filter.

    Use it when few rows of a large, wide input match. Both sides are scanned several times and must
    be deterministic. With `store`, the candidate rows are checkpointed rather than computed three
    times. That reads every column, so it only pays off when the caller needs most of them.

    Pass the lookup table's row `count`, or a tight upper bound, to save one scan of it.
    """
    if count is None or _may_fit_broadcast(lookup_df, count):
        if fits_broadcast(lookup_df):
            return df.join(broadcast(lookup_df), key, how)
        count = lookup_df.count() if count is None else count
    may_match = sieve.bloom_might_contain(
        column(key), lookup_df.select(column(key)), count
    )
    candidates_df = df.filter(may_match)
    # A saturated Bloom filter has many false positives, so checkpointing would copy much of the input.
    if store and count <= sieve.CROWDED:
        candidates_df = checkpoint(candidates_df)
    joined_df = SaltedRows(candidates_df, [key]).join(lookup_df, how)
    if how == "left_semi":
        return joined_df
    return joined_df.unionByName(df.filter(~may_match), allowMissingColumns=True)


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint if the estimated size is within `max_bytes`. Pass a materialized `df`."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size is within `max_bytes` (default: the session threshold)."""
    max_bytes = (
        _get_broadcast_threshold(df.sparkSession) if max_bytes is None else max_bytes
    )
    if max_bytes < 0:
        return False
    size_bytes = df.agg(F.sum(_bytes(struct(*df.columns), df.schema))).first()[0]
    return (size_bytes or 0) <= max_bytes


class SaltedRows:
    """Rows salted for shuffle joins, with each hot key distributed over several salt values.

    Spark's built-in skew join handling does not apply when one side has just been aggregated by
    the join key, which is the case for most lookup tables in this project.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._on = list(on)
        num_salts = (
            ceil(F.count("*") / skew.SAMPLE_ROWS_PER_SPLIT).cast("int").alias(_SALTS)
        )
        salt_counts_df = (
            skew.sample_for_skew(df.select(*on)).groupBy(*on).agg(num_salts)
        )
        # There are no more hot keys than splits, so the size of this broadcast is bounded.
        self._large_keys = broadcast(checkpoint(salt_counts_df.filter(col(_SALTS) > 1)))
        # Null keys never match, so those rows can go to any partition.
        has_null_key = reduce(Column.__or__, (col(name).isNull() for name in on))
        # The row hash distributes a key confined to one input split; the origin distributes duplicates.
        row_hash = F.hash(*map(column, df.columns)).cast("bigint") + skew.origin()
        salt = when(has_null_key, row_hash).otherwise(
            pmod(row_hash, coalesce(_SALTS, lit(1)))
        )
        self.rows = self._with_salt(df, salt)

    def keep_partitioned(self) -> "SaltedRows":
        """Repartition, sort and cache the rows, so that repeated joins shuffle only the lookup side."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key = [*self._on, _SALT]
        self.rows = (
            self.rows.repartition(num_partitions, *key)
            .sortWithinPartitions(*key)
            .persist()
        )
        return self

    def join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        all_salts = sequence(lit(0), coalesce(_SALTS, lit(1)) - 1)
        replicated_df = self._with_salt(lookup_df, explode(all_salts))
        return self.rows.join(replicated_df, [*self._on, _SALT], how).drop(_SALT)

    def _with_salt(self, side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(self._large_keys, self._on, "left")
            .withColumn(_SALT, salt)
            .drop(_SALTS)
        )


def _may_fit_broadcast(df: DataFrame, count: int) -> bool:
    """Return whether `count` rows fit the broadcast threshold at the minimum 8 bytes per value."""
    return count * len(df.columns) * 8 <= _get_broadcast_threshold(df.sparkSession)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("_kmgtp".index(unit) if unit else 0)


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size: 8 bytes plus any variable-length content."""
    if isinstance(kind, StructType):
        content_bytes = sum(
            (_bytes(value[field.name], field.dataType) for field in kind), lit(0)
        )
    elif isinstance(kind, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, x: acc + _bytes(x, kind.elementType),
        )
    elif isinstance(kind, StringType):
        content_bytes = octet_length(value)
    else:
        return lit(8)
    return coalesce(content_bytes.cast("bigint"), lit(0)) + 8
