"""Evaluate the fraud rules against the labels and compare alternative thresholds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    try_divide,
)

from cardsift.config import Rules
from cardsift.functions.fingerprints import row_fingerprint
from cardsift.functions.measures import (
    classification_metric_aggs,
    is_fraud,
    sum_aggs,
    total,
)
from cardsift.operators import screening
from cardsift.operators.shapes import aggregate_to_rows

_RULE_NAMES = {
    screening.HIGH_VALUE_FLAG: "high_value",
    screening.FAST_TRANSACTIONS_FLAG: "fast",
    screening.MULTI_STATE_FLAG: "multi_state",
}


def evaluate_rules(transactions: DataFrame, rules: Rules) -> DataFrame:
    """Compute classification metrics for each rule and for all rules combined ('any')."""
    required_cols = ["cc_num", "trans_num", "unix_time", "amt", "is_fraud", "state"]
    projected_df = transactions.select(*required_cols, row_fingerprint(transactions))
    flagged_df = screening.add_flags(projected_df, rules)
    flag_cols = [flag for flag in _RULE_NAMES if flag in flagged_df.columns]
    predictions = {_RULE_NAMES[flag]: col(flag) == 1 for flag in flag_cols}
    predictions["any"] = reduce(Column.__or__, predictions.values(), lit(False))
    rule_aggs = (
        [lit(name).alias("rule"), *classification_metric_aggs(pred)]
        for name, pred in predictions.items()
    )
    return aggregate_to_rows(flagged_df, rule_aggs)


def compute_threshold_curve(
    transactions: DataFrame, step: int = 100, max_threshold: int = 20_000
) -> DataFrame:
    """Evaluate the high-value rule at each multiple of `step` up to `max_threshold`.

    Each row is bucketed once, under the highest threshold it exceeds. The curve is the cumulative
    sum of those buckets in descending threshold order.
    """
    amt = col("amt")
    clamped_amt = ceil(greatest(least(amt, lit(max_threshold + 1)), lit(0)))
    threshold_bucket = (
        (floor((clamped_amt - 1) / step) * step).cast("int").alias("threshold")
    )
    bucket_counts_df = transactions.groupBy(threshold_bucket).agg(
        count("*").alias("flagged"),
        count_if(is_fraud()).alias("fraud_caught"),
        total(amt, where=is_fraud()).alias("fraud_amt_caught"),
    )
    metric_cols = bucket_counts_df.columns[1:]
    thresholds_df = transactions.sparkSession.range(
        0, max_threshold + 1, step, 1
    ).select(col("id").cast("int").alias("threshold"))
    by_threshold = bucket_counts_df.unionByName(
        thresholds_df, allowMissingColumns=True
    ).groupBy("threshold")
    descending_window = Window.orderBy(desc("threshold"))
    curve_df = by_threshold.agg(*sum_aggs(*metric_cols)).select(
        "threshold",
        *(F.sum(name).over(descending_window).alias(name) for name in metric_cols),
        F.sum("fraud_caught").over(Window.partitionBy()).alias("all_fraud"),
    )
    return curve_df.filter(col("threshold") >= 0).select(
        "threshold",
        *metric_cols,
        try_divide("fraud_caught", "flagged").alias("precision"),
        try_divide("fraud_caught", "all_fraud").alias("recall"),
    )
