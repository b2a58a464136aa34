"""Unsupervised anomaly scoring for transactions.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): the rarer a
row's feature buckets, the higher its score. Amount histograms are computed per category.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ln, when

from cardsift.models.features import UNKNOWN, with_all_features
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import checkpoint, materialize

# Each of these features has a single small histogram, shared across all categories.
_SHARED_FEATURES = ("hour", "distance", "pause")


def anomaly_scores(transactions_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols` and a `score`: the total surprisal of the row's features, in nats."""
    features_df = materialize(with_all_features(transactions_df, keep_cols))
    feature_counts_df = checkpoint(
        features_df.groupBy("features").count().select("features.*", "count")
    )
    features = col("features")
    score = col("amount_surprise")
    for name, histogram in _collect_histograms(feature_counts_df).items():
        score += _surprisal(features[name], histogram)
    join_keys = ["category", "amount"]
    keyed_df = features_df.withColumns({name: features[name] for name in join_keys})
    scored_df = lookup_join(
        keyed_df, _compute_amount_surprisal(feature_counts_df), join_keys, "inner"
    )
    return scored_df.select(*keep_cols, score.alias("score"))


def _compute_amount_surprisal(feature_counts_df: DataFrame) -> DataFrame:
    bucket_counts_df = feature_counts_df.groupBy("category", "amount").agg(
        F.sum("count").alias("count")
    )
    probability = col("count") / F.sum("count").over(Window.partitionBy("category"))
    return checkpoint(
        bucket_counts_df.withColumn("amount_surprise", -ln(probability)).drop("count")
    )


def _collect_histograms(feature_counts_df: DataFrame) -> dict[str, dict[str, int]]:
    """Collect the row count per bucket for each shared feature, excluding the unknown bucket."""
    unpivoted_df = feature_counts_df.unpivot(
        ["count"], list(_SHARED_FEATURES), "feature", "band"
    )
    bucket_counts_df = (
        unpivoted_df.filter(col("band") != UNKNOWN)
        .groupBy("feature", "band")
        .sum("count")
    )
    histograms = {name: {} for name in _SHARED_FEATURES}
    for name, bucket, count in sorted(bucket_counts_df.collect()):
        histograms[name][bucket] = count
    return histograms


def _surprisal(bucket: Column, histogram: Mapping[str, int]) -> Column:
    """Return the negative log probability of a bucket.

    A missing value is not evidence of fraud, so it gets the mean surprisal (the entropy).
    """
    probabilities = {
        name: count / sum(histogram.values()) for name, count in histogram.items()
    }
    entropy = -math.fsum(p * math.log(p) for p in probabilities.values())
    bucket_surprisals = (
        when(bucket == name, -math.log(p)) for name, p in probabilities.items()
    )
    return coalesce(*bucket_surprisals, lit(entropy))
