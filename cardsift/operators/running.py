"""Global running totals that avoid a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from cardsift.sources.workspace import materialize

_RANGE_ID = "_range"


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of the integer `weight` over all preceding rows.

    A weight of 1 gives a 0-based row index. Ties in `order_by` are broken arbitrarily. The rows are
    range-partitioned and materialized, and one sum per partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_ID, spark_partition_id())
    )
    partition_sums = dict(
        partitioned_df.groupBy(_RANGE_ID).agg(F.sum(weight)).collect()
    )
    offsets = accumulate(
        (partition_sums.get(i) or 0 for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    partition_offset = lit(list(offsets)).cast("array<bigint>")[col(_RANGE_ID)]
    window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = coalesce(F.sum(weight).over(window), lit(0))
    return partitioned_df.withColumn(output_col, partition_offset + local_sum).drop(
        _RANGE_ID
    )
