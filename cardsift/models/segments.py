"""Cluster cards into segments by transaction amount and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p

from cardsift.functions.clock import utc_hour
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.outliers import mean_and_stddev
from cardsift.sources.workspace import materialize


def build_card_features(transactions: DataFrame) -> DataFrame:
    """Compute each card's mean log amount and its share of transactions per six-hour period."""
    hour = utc_hour(col(EVENT_TIME_COL))
    period_shares = (
        avg(hour.between(start, start + 5).cast("double")).alias(
            f"share_{start}_{start + 5}"
        )
        for start in range(0, 24, 6)
    )
    timestamped_df = transactions.filter(col(EVENT_TIME_COL).isNotNull())
    return timestamped_df.groupBy("cc_num").agg(
        avg(log1p(F.abs("amt"))).alias("mean_log_amt"), *period_shares
    )


def card_segments(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each card's features and its `segment`, from k-means on the standardised features.

    K-means can converge to a poor local optimum, so the best of `num_runs` runs is kept. Segments
    are numbered by ascending spend, which keeps their labels comparable between runs.
    """
    features_df = materialize(build_card_features(transactions))
    feature_cols = features_df.columns[1:]
    feature_stats = features_df.agg(
        *(mean_and_stddev(col(name)) for name in feature_cols)
    ).first()
    standardised_cols = [
        (col(name) - stats.mean) / stats.stddev
        for name, stats in zip(feature_cols, feature_stats)
        if stats.stddev
    ]
    if not standardised_cols:
        return features_df.withColumn("segment", lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    models = (
        KMeans(k=num_segments, seed=seed, tol=0.01).fit(vectors_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(vectors_df).select(*features_df.columns, segment)
