"""Write-once Parquet directories that are read back with their original schema."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cardsift.sources import storage

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"


def write_directory(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    rows_per_file: int = 0,
) -> None:
    """Write `df` to a directory that must not exist yet, adding the success marker last.

    If `rows_per_file` is set, the caller's partitioning is preserved instead of being rebalanced.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    if partition_by and not rows_per_file:
        # Without this, every task writes a small file to every partition. Rebalancing coalesces
        # small partitions and splits large ones across tasks.
        df = df.hint("rebalance", *partition_by)
    writer = (
        df.write.option("compression", compression)
        .option("maxRecordsPerFile", rows_per_file)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )
    writer.parquet(path, partitionBy=list(partition_by))
    schema = move_partition_columns_last(df.schema, partition_by)
    storage.write_text(spark, storage.join(path, SCHEMA_FILE), schema.json())
    storage.write_text(spark, storage.join(path, SUCCESS_MARKER), "")


def is_complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, storage.join(path, SUCCESS_MARKER))


def move_partition_columns_last(
    schema: StructType, partition_by: Sequence[str]
) -> StructType:
    """Return the schema with partition columns last, matching the order Spark reads them in."""
    data_fields = [field for field in schema if field.name not in partition_by]
    return StructType(data_fields + [schema[name] for name in partition_by])


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema that a directory was written with.

    Partition values are stored in directory names, so Spark would infer category '007' as the
    integer 7. Externally written directories have no schema file, so their schema is inferred
    with `category` forced to string.
    """
    schema_file = storage.join(path, SCHEMA_FILE)
    if storage.exists(spark, schema_file):
        return StructType.fromJson(json.loads(storage.read_text(spark, schema_file)))
    inferred_schema = spark.read.parquet(path).schema
    category_field = StructField("category", StringType())
    return StructType(
        [
            category_field if field.name == category_field.name else field
            for field in inferred_schema
        ]
    )


def partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Infer a directory's partition columns from its `key=value` subdirectory names."""
    partition_cols = []
    while subdirs := storage.names(spark, path, "*=*"):
        partition_cols.append(subdirs[0].partition("=")[0])
        path = storage.join(path, subdirs[0])
    return partition_cols


def partitions(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the leaf partition paths relative to `path`, or a single empty path if `depth` is 0."""
    return storage.names(spark, path, "/".join(["*=*"] * depth)) if depth else [""]
