"""Row-level extracts for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from cardsift.functions.measures import is_fraud
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.cleaning import add_time_features
from cardsift.operators.ranking import top_per_group

REVIEW_COLUMNS = ("trans_num", "cc_num", "category", "amt", "is_fraud")


def fraud_rows(transactions: DataFrame) -> DataFrame:
    """Return the transactions labelled as fraud, with time features added."""
    columns = [
        "trans_num",
        "cc_num",
        EVENT_TIME_COL,
        "amt",
        "merchant",
        "category",
        "state",
    ]
    return add_time_features(transactions.filter(is_fraud()).select(*columns))


def sample_for_review(
    transactions: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `size` fraud and `size` non-fraud transactions per category for label review.

    Each stratum keeps the rows with the lowest hashes, so the sample is uniform and independent of
    row order. `weight` is the number of transactions in the stratum that a sampled row represents.
    """
    strata_cols = ["category", "fraud"]
    candidates_df = (
        transactions.filter(col("trans_num").isNotNull())
        .select(*REVIEW_COLUMNS, is_fraud().alias("fraud"))
        .distinct()
    )
    row_hash = xxhash64(lit(seed), *REVIEW_COLUMNS)
    sampled_df = top_per_group(
        candidates_df, strata_cols, [row_hash, *REVIEW_COLUMNS], size
    )
    sizes_df = candidates_df.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    joined_df = sampled_df.join(sizes_df, strata_cols)
    return joined_df.select(*REVIEW_COLUMNS, "stratum_size", weight.alias("weight"))
