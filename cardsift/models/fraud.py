"""Train, apply, evaluate and explain the fraud scorecard."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from cardsift.config import Rules, Schema
from cardsift.functions.measures import is_fraud, total
from cardsift.layout import EVENT_TIME_COL
from cardsift.models import scorecard
from cardsift.models.features import with_all_features, with_row_features
from cardsift.models.scorecard import Scorecard
from cardsift.operators import cleaning
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.sources import datasets, storage
from cardsift.sources.workspace import materialize
from cardsift.streaming.job import StreamJob

log = logging.getLogger(__name__)

SCORED_COLUMNS = ("trans_num", "cc_num", EVENT_TIME_COL, "amt", "is_fraud")


def backtest(
    transactions_df: DataFrame, split_time: datetime, output_dir: str
) -> tuple[Scorecard, DataFrame]:
    """Train on the rows before `split_time` and score the rest, dropping null event times.

    The model and its evaluation metrics are saved under `output_dir` as `model` and `quality`.
    The scored rows include their `features` and the `points` for each feature.
    """
    timestamped_df = transactions_df.filter(col(EVENT_TIME_COL).isNotNull())
    features_df = materialize(with_all_features(timestamped_df, SCORED_COLUMNS))
    model = scorecard.train(features_df.filter(col(EVENT_TIME_COL) < split_time))
    model.save(storage.join(output_dir, "model"))
    scored_df = model.score(features_df.filter(col(EVENT_TIME_COL) >= split_time))
    metrics_df = datasets.overwrite_and_read(
        quality(scored_df), storage.join(output_dir, "quality")
    )
    log.info(
        "Model quality from %s on: %s", split_time.date(), metrics_df.first().asDict()
    )
    return model, scored_df


def quality(scored_df: DataFrame) -> DataFrame:
    """Compute ranking (`auc`, `average_precision`) and calibration (`brier`) metrics for `score`.

    All three are exact: scores are ranked with distributed prefix sums, without binning.
    """
    positives = col("fraud")
    negatives = col("other")
    score_counts_df = scored_df.groupBy("score").agg(
        count_if(is_fraud()).alias("fraud"),
        count_if(~is_fraud()).alias("other"),
        F.sum((col("score") - is_fraud().cast("double")) ** 2).alias("squared_error"),
    )
    cumulative_df = with_exclusive_prefix_sum(
        score_counts_df, [desc("score")], positives, "fraud_above"
    )
    cumulative_df = with_exclusive_prefix_sum(
        cumulative_df, [desc("score")], positives + negatives, "rows_above"
    )
    thresholds_df = cumulative_df.withColumns(
        {
            "caught": col("fraud_above") + positives,
            "flagged": col("rows_above") + positives + negatives,
        }
    )
    concordant_pairs = F.sum(negatives * (col("caught") - positives / 2))
    return thresholds_df.agg(
        total(positives + negatives).alias("transactions"),
        total(positives).alias("total_fraud"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        try_divide(
            F.sum(positives * (col("caught") / col("flagged"))), F.sum(positives)
        ).alias("average_precision"),
        try_divide(F.sum("squared_error"), F.sum(positives + negatives)).alias("brier"),
    )


def explain_scores(
    scored_df: DataFrame, min_score: float = 0.1, max_reasons: int = 3
) -> DataFrame:
    """Return the top positive feature contributions for each row scoring at least `min_score`.

    The output has one row per reason, ranked by contribution. `odds_factor` is the factor by which
    `value` multiplies the odds of fraud relative to an average value. The model is additive, so
    this attribution is exact.
    """
    contributions = (
        struct(
            col("points")[name].alias("points"),
            lit(name).alias("feature"),
            col("features")[name].alias("value"),
        )
        for name in scored_df.schema["features"].dataType.names
    )
    top_contributions = F.slice(
        sort_array(array(*contributions), asc=False), 1, max_reasons
    )
    return (
        scored_df.filter(col("score") >= min_score)
        .select("*", posexplode(top_contributions).alias("place", "reason"))
        .filter(col("reason.points") > 0)
        .select(
            *scored_df.drop("features", "points").columns,
            (col("place") + 1).alias("position"),
            "reason.feature",
            "reason.value",
            exp("reason.points").alias("odds_factor"),
        )
    )


def score_stream(
    job: StreamJob,
    history_df: DataFrame,
    deliveries_df: DataFrame,
    rules: Rules,
    schema: Schema,
) -> DataFrame:
    """Append a score for each incoming row that has a card number and an amount, labelled or not.

    The first run trains on `history_df` and saves the model. Later runs load it, so all rows in an
    output are scored by the same model.
    """
    model_path = job.path("model")
    if not datasets.VersionedDataset(job.spark, model_path).exists():
        scorecard.train(with_row_features(history_df, ["is_fraud"])).save(model_path)
    model = Scorecard.load(job.spark, model_path)
    # Wrap the id in a struct so that its raw value survives type casting.
    wrapped_df = deliveries_df.withColumn("delivered", struct("trans_num"))
    valid_df = cleaning.prepare_usable_rows(
        wrapped_df, schema, replace(rules, critical=("cc_num", "amt"))
    )
    features_df = with_row_features(
        valid_df, ["delivered.trans_num", "cc_num", "amt", "is_fraud"]
    )
    scores_df = model.score(features_df).drop("features", "points")
    read_scores = job.append("scores", scores_df)
    job.wait()
    return read_scores()
