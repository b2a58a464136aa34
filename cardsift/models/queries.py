"""Run the models on the tables in a data directory. Trained models are saved in `job_dir`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsift.config import load_rules, load_schema
from cardsift.models import anomaly, forecast, fraud, segments
from cardsift.sources.tables import DELIVERIES, HISTORY
from cardsift.sources.workspace import resolve_job_dir
from cardsift.streaming.job import StreamJob

# Train/test split: the fraud model is trained on rows before this time and evaluated on the rest.
BACKTEST_SPLIT = datetime(2024, 5, 1, tzinfo=UTC)


def fraud_classifier(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Train on transactions before `BACKTEST_SPLIT` and return fraud probabilities for the rest."""
    output_dir = resolve_job_dir(spark, job_dir, "classifier")
    _, scored_df = fraud.backtest(
        HISTORY.read(spark, data_dir), BACKTEST_SPLIT, output_dir
    )
    return scored_df.drop("features", "points")


def explain_fraud_scores(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return up to three reasons for each transaction with a fraud probability of at least 0.1."""
    output_dir = resolve_job_dir(spark, job_dir, "explanations")
    _, scored_df = fraud.backtest(
        HISTORY.read(spark, data_dir), BACKTEST_SPLIT, output_dir
    )
    return fraud.explain_scores(scored_df)


def stream_score_deliveries(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Score deliveries as they arrive, using a model trained on historical transactions."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    job = StreamJob(spark, resolve_job_dir(spark, job_dir, "stream-scores"))
    history_df = HISTORY.read(spark, data_dir)
    deliveries_df = DELIVERIES.stream(spark, data_dir)
    return fraud.score_stream(job, history_df, deliveries_df, rules, schema)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unsupervised anomaly score for each historical transaction."""
    keep_cols = ["trans_num", "cc_num", "amt", "is_fraud"]
    return anomaly.anomaly_scores(HISTORY.read(spark, data_dir), keep_cols)


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into five segments by spending time and amount."""
    return segments.card_segments(HISTORY.read(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual row counts per category for the last 14 days."""
    return forecast.backtest_volume(HISTORY.read(spark, data_dir))
