"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows.

Each input task builds one sketch per key. Sketches are merged in two stages, so that no single task
has to merge the output of all the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from cardsift.functions.measures import is_fraud
from cardsift.reports.breakdowns import month_or_unknown

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# At this KLL sketch size, the rank error rarely reaches 0.01% of the group's rows.
QUANTILE_SKETCH_SIZE = 2**15

# 2**14 HyperLogLog registers give distinct counts with a standard error under 1%.
REGISTER_BITS = 14

# With this many top-k counters, the frequency error is below 0.05% of all rows.
TRACKED_KEYS = 6_000

# Number of groups per key in the first merge stage.
MERGE_GROUPS = 256


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles per category, separately for fraud and non-fraud rows."""
    amounts_df = transactions.select(
        "category", is_fraud().alias("fraud"), "amt", _merge_group()
    )
    partial_df = amounts_df.groupBy("category", "fraud", "group").agg(
        count("*").alias("transactions"),
        kll_sketch_agg_double("amt", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(QUANTILES.values()))
    )
    return partial_df.groupBy("category", "fraud").agg(
        F.sum("transactions").alias("transactions"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_distinct_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded cards per category and month, with an 'all' rollup.

    The rollup is a union of the monthly sketches, so a card active in several months counts once.
    """
    card_hash = xxhash64("cc_num")
    salted_df = transactions.select("*", _merge_group())
    monthly_df = salted_df.groupBy("category", month_or_unknown(), "group").agg(
        count("*").alias("transactions"),
        hll_sketch_agg(card_hash, REGISTER_BITS).alias("cards"),
        hll_sketch_agg(when(is_fraud(), card_hash), REGISTER_BITS).alias("fraud_cards"),
    )
    return (
        monthly_df.withColumn("month", explode(array("month", lit("all"))))
        .groupBy("category", "month")
        .agg(
            F.sum("transactions").alias("transactions"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("cards", "fraud_cards")
            ),
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the cards and merchants with at least `min_share` of all rows, with estimated counts.

    The threshold is 75% of `min_share` to allow for sketch error: every key that reaches
    `min_share` is returned, and no key with less than half of it is.
    """
    threshold = min_share * 0.75
    max_items_tracked = lit(max(TRACKED_KEYS, int(30 / min_share)))
    keys_df = transactions.select(
        _merge_group(),
        explode(create_map(lit("card"), "cc_num", lit("merchant"), "merchant")),
    )
    partial_df = keys_df.groupBy(col("key").alias("kind"), "group").agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("value"), max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_df = partial_df.groupBy("kind").agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        merged_df.select("kind", "rows", inline(top_k))
        .filter(col("count") >= col("rows") * threshold)
        .select("kind", col("item").alias("name"), col("count").alias("transactions"))
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group")
