"""Compact the small files that loads create in each dataset partition into fewer, larger files."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lit,
    regexp_replace,
    struct,
)

from cardsift import session
from cardsift.config import ConfigError
from cardsift.functions.clock import utc_date
from cardsift.functions.measures import fraud_count_aggs, total
from cardsift.functions.parsing import column
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.joins import lookup_join
from cardsift.sources import storage
from cardsift.sources.datasets import VersionedDataset, Version
from cardsift.sources.workspace import materialize, release_materialized

ROWS_PER_FILE = 100_000

_FILE = "_file"
_ROW = "_row"
_FIRST_ROW = "_first_row"


def compact(
    dataset: VersionedDataset, rows_per_file: int = ROWS_PER_FILE, force: bool = False
) -> Version:
    """Rewrite partitions that need compaction into as few files as possible and return the version.

    A partition needs compaction if it has an oversized file or more than twice the minimum number
    of files. `force` rewrites all partitions. Row contents and other partitions' files are
    unchanged, and a failure leaves the dataset intact. No version is created if there is nothing to
    compact. Loads can run concurrently; their files are left for the next compaction.
    """
    if rows_per_file < 1:
        raise ConfigError("a file must be able to hold a row")
    version = dataset.version()
    partition_window = Window.partitionBy("partition")
    min_files = ceil(F.sum("rows").over(partition_window) / rows_per_file)
    needs_compaction = (F.max("rows").over(partition_window) > rows_per_file) | (
        count("*").over(partition_window) > 2 * min_files
    )
    row_offset = F.sum("rows").over(partition_window.orderBy(_FILE)) - col("rows")
    files_df = materialize(
        count_rows_per_file(dataset, version)
        .select(
            _FILE,
            row_offset.alias(_FIRST_ROW),
            (needs_compaction | lit(force)).alias("untidy"),
        )
        .filter("untidy")
        .drop("untidy")
    )
    folder = _relative_folder(dataset, col(_FILE))
    folders_to_rewrite = [
        name for (name,) in files_df.select(folder).distinct().collect()
    ]
    if folders_to_rewrite or force:
        df = _repartition_by_output_file(
            dataset,
            replace(version, folders=folders_to_rewrite),
            files_df,
            rows_per_file,
        )
        version = dataset.refile(version, folders_to_rewrite, df, rows_per_file)
    release_materialized(files_df)
    return version


def count_rows_per_file(dataset: VersionedDataset, version: Version) -> DataFrame:
    """Return the `partition` struct and row count (`rows`) of each non-empty data file."""
    partition = (
        struct(*map(column, version.partition_by)) if version.partition_by else lit(0)
    )
    df = dataset.scan(version, col("_metadata.file_path").alias(_FILE))
    return df.groupBy(partition.alias("partition"), _FILE).agg(count("*").alias("rows"))


def compact_and_report(
    dataset: VersionedDataset, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact transactions that are partitioned by category, and expire the superseded files.

    The result describes each category as it is stored afterwards, and says how many files it had.
    """
    category = col("partition.category")
    files_before_df = materialize(
        count_rows_per_file(dataset, dataset.version())
        .groupBy(category)
        .agg(count("*").alias("files_before"))
    )
    compacted_version = compact(dataset, rows_per_file)
    dataset.expire()
    load_count = count_distinct(struct(utc_date(col(EVENT_TIME_COL)))).alias("loads")
    metrics_df = (
        dataset.scan(compacted_version)
        .groupBy("category")
        .agg(*fraud_count_aggs(), total(col("amt")).alias("total_amt"), load_count)
    )
    files_after_df = (
        count_rows_per_file(dataset, compacted_version)
        .groupBy(category)
        .agg(count("*").alias("files_after"), F.max("rows").alias("largest_file_rows"))
    )
    return metrics_df.join(files_before_df, "category").join(files_after_df, "category")


def _repartition_by_output_file(
    dataset: VersionedDataset, version: Version, files_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition so that all rows of an output file are in the same task.

    Rows are numbered within a partition by file offset plus row index, which avoids a sort. Every
    output file except the last is then full, and a large partition is spread over many tasks.
    """
    metadata_cols = col("_metadata.file_path").alias(_FILE), col(
        "_metadata.row_index"
    ).alias(_ROW)
    indexed_df = lookup_join(
        dataset.scan(version, *metadata_cols), files_df, [_FILE], "inner"
    )
    output_file_id = floor((col(_FIRST_ROW) + col(_ROW)) / rows_per_file)
    num_partitions = session.get_shuffle_partitions(dataset.spark)
    shuffled_df = indexed_df.drop(_FILE).repartition(
        num_partitions, *map(column, version.partition_by), output_file_id
    )
    return shuffled_df.drop(_ROW, _FIRST_ROW)


def _relative_folder(dataset: VersionedDataset, file_path: Column) -> Column:
    relative_path = storage.relative_path(dataset.spark, dataset.path, file_path)
    return regexp_replace(relative_path, r"/?[^/]*\z", "")
