"""Sampling helpers for detecting skewed keys that are too large for one task.

The data is modeled as equal-sized splits, several per shuffle partition. Sampling a fixed number of
rows per split estimates how many splits each key spans. The sample only affects how work is
distributed: results never depend on it and are always computed from the full input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

SPLITS_PER_PARTITION = 8
MAX_SPLITS = 65_536
SAMPLE_ROWS_PER_SPLIT = 16

ORIGIN = "_origin"


def origin() -> Column:
    """Return the input partition ID, for use as a salt to distribute otherwise identical rows.

    Unlike a random salt, it stays the same when a task is retried after an executor is lost.
    """
    return spark_partition_id().alias(ORIGIN)


def get_split_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions * SPLITS_PER_PARTITION, MAX_SPLITS)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample about `SAMPLE_ROWS_PER_SPLIT` rows per split, up to roughly a million in total."""
    sample_size = get_split_count(df.sparkSession) * SAMPLE_ROWS_PER_SPLIT
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)
