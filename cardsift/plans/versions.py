"""Inspect and compare the versions of a published dataset to review a publish or a rollback."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from cardsift.config import ConfigError
from cardsift.functions.measures import fraud_count_aggs, sum_aggs, total
from cardsift.functions.parsing import column
from cardsift.operators.shapes import create_local_df
from cardsift.sources.datasets import VersionedDataset, Version

NET_COPIES = "net_copies"

_HISTORY_SCHEMA = "version int, action string, based_on int, created_at string, folders int, is_current boolean"


def history(dataset: VersionedDataset) -> DataFrame:
    """Return each version's action, creation time and base version, reading only metadata."""
    current_version = dataset.version().number
    rows = (
        (
            v.number,
            v.action,
            v.based_on,
            v.created_at,
            len(v.folders),
            v.number == current_version,
        )
        for v in dataset.history()
    )
    return create_local_df(dataset.spark, rows, _HISTORY_SCHEMA)


def by_category(
    dataset: VersionedDataset, version_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Return row, fraud, amount and file totals per category for the given versions (default all)."""
    current_version = dataset.version().number
    versions = (
        dataset.history()
        if version_numbers is None
        else map(dataset.version, version_numbers)
    )
    file_stats_df = reduce(
        lambda a, b: a.union(b),
        (_compute_file_stats(dataset, version) for version in versions),
    )
    return file_stats_df.groupBy("version", "category").agg(
        (col("version") == current_version).alias("is_current"),
        *sum_aggs("transactions", "total_fraud", "total_amt"),
        count("*").alias("files"),
    )


def diff_versions(
    dataset: VersionedDataset, old_number: int, new_number: int | None = None
) -> DataFrame:
    """Return the rows whose occurrence count differs between two versions.

    `new_number` defaults to the current version. Each distinct row is listed once with
    `net_copies`, positive for added copies and negative for removed ones, so an update appears as
    one delete and one insert. Comparison is null-safe, a column missing from a version is treated
    as null, and a column whose type changed is compared as a string.

    Files shared by both versions are skipped, so diffing an incremental load scans only that load.
    Duplicates are partially aggregated before the single shuffle, so they do not cause skew.
    """
    old_version = dataset.version(old_number)
    new_version = dataset.version(new_number)
    if NET_COPIES in (
        name.lower() for name in old_version.schema.names + new_version.schema.names
    ):
        raise ConfigError(f"{dataset.path} has a column {NET_COPIES} of its own")
    removed_df = _read_unshared_folders(dataset, old_version, new_version).withColumn(
        NET_COPIES, lit(-1)
    )
    added_df = _read_unshared_folders(dataset, new_version, old_version).withColumn(
        NET_COPIES, lit(1)
    )
    combined_df = added_df.unionByName(removed_df, allowMissingColumns=True)
    data_cols = (column(name) for name in combined_df.columns if name != NET_COPIES)
    return (
        combined_df.groupBy(*data_cols)
        .agg(*sum_aggs(NET_COPIES))
        .filter(col(NET_COPIES) != 0)
    )


def count_changes(diff_df: DataFrame) -> DataFrame:
    """Summarize the output of `diff_versions` as one row with `rows_added` and `rows_removed`."""
    net_copies = col(NET_COPIES)
    return diff_df.agg(
        total(net_copies, where=net_copies > 0).alias("rows_added"),
        total(-net_copies, where=net_copies < 0).alias("rows_removed"),
    )


def _read_unshared_folders(
    dataset: VersionedDataset, version: Version, other: Version
) -> DataFrame:
    """Read the folders in `version` but not in `other`, cast to types compatible with both."""

    def cast_to_common_type(name: str) -> Column:
        data_type = version.schema[name].dataType
        type_changed = (
            name in other.schema.names and other.schema[name].dataType != data_type
        )
        return column(name).cast("string" if type_changed else data_type).alias(name)

    folders = sorted(set(version.folders) - set(other.folders))
    df = dataset.scan(replace(version, folders=folders))
    return df.select(*map(cast_to_common_type, df.columns))


def _compute_file_stats(dataset: VersionedDataset, version: Version) -> DataFrame:
    version_df = dataset.scan(version, col("_metadata.file_path").alias("_file"))
    stats_df = version_df.groupBy("category", "_file").agg(
        *fraud_count_aggs(), total(col("amt")).alias("total_amt")
    )
    return stats_df.withColumn("version", lit(version.number))
