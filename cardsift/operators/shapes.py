"""Build and reshape small tables, for reports that need a fixed set of rows even on empty input."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_COPIES_PER_EXPLODE = 2**16


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation via Arrow, since a plain list would start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def labels(spark: SparkSession, col_name: str, values: Sequence[str]) -> DataFrame:
    """Create a small single-column DataFrame with one row per value."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(col_name)
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, exploding in two steps to limit the array size."""
    chunk_starts = sequence(lit(0), num_copies - 1, lit(_MAX_COPIES_PER_EXPLODE))
    copy_indices = sequence(
        lit(1), least(num_copies - col("_start"), lit(_MAX_COPIES_PER_EXPLODE))
    )
    chunks_df = df.where(num_copies > 0).withColumn("_start", explode(chunk_starts))
    return chunks_df.withColumn("_copy", explode(copy_indices)).drop("_start", "_copy")


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Fill the date gaps in a table of one row per `day` with rows of zeros."""
    day_before_next = date_sub(lead("day").over(Window.orderBy("day")), 1)
    date_ranges_df = daily_df.withColumn("until", coalesce(day_before_next, "day"))
    is_original_day = col("each_day") == col("day")
    measure_cols = [name for name in daily_df.columns if name != "day"]
    return date_ranges_df.withColumn(
        "each_day", explode(sequence("day", "until"))
    ).select(
        col("each_day").alias("day"),
        *(
            when(is_original_day, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def aggregate_to_rows(df: DataFrame, agg_sets: Iterable[Sequence[Column]]) -> DataFrame:
    """Compute several sets of identically aliased aggregates in one pass, one output row per set."""
    agg_structs = array(*(struct(*aggs) for aggs in agg_sets))
    return df.agg(agg_structs.alias("lines")).select(inline("lines"))
