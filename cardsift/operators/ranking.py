"""Top-N rows and most frequent value per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def top_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based row number in `position`.

    Spark applies the limit in each task before the shuffle, so a large group does not cause skew.
    This holds for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def mode_with_count(value: Column, count: Column) -> Column:
    """Aggregate value counts to a struct of the most frequent `value` and its `count`.

    Ties go to the smallest value. Nulls are ignored; if all values are null, both fields are null.
    """
    mode = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value.alias("value")))
    )
    return struct(mode["value"].alias("value"), (-mode["rank"]).alias("count"))
