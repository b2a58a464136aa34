"""Entry points that run the fraud detection queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.config import load_rules
from cardsift.detection import (
    accounts,
    behaviour,
    blocking,
    hindsight,
    incidents,
    sequences,
    tuning,
)
from cardsift.layout import EVENT_TIME_COL
from cardsift.sources.tables import (
    CARD_BILLING,
    CARD_STATUS_LOG,
    HISTORY,
    LABEL_UPDATES,
)

_OUTPUT_COLUMNS = ("cc_num", "trans_num", EVENT_TIME_COL, "amt", "is_fraud")


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each transaction and the card's previous one."""
    return sequences.compute_transaction_gaps(HISTORY.read(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive transactions on a card that are too far apart for the elapsed time."""
    return sequences.impossible_travel(HISTORY.read(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were probably charged twice."""
    return sequences.double_charges(HISTORY.read(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its card's rolling count and spend over the last hour and day."""
    return behaviour.velocity(HISTORY.read(spark, data_dir))


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments that follow small test charges within an hour."""
    return behaviour.card_testing(HISTORY.read(spark, data_dir))


def card_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far above the card's historical spend."""
    return behaviour.find_amount_anomalies(
        HISTORY.read(spark, data_dir).select(*_OUTPUT_COLUMNS)
    )


def inactive_card_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions on cards that the issuer did not list as active at the time."""
    status_log = CARD_STATUS_LOG.read(spark, data_dir)
    return accounts.find_inactive_card_transactions(
        HISTORY.read(spark, data_dir).select(*_OUTPUT_COLUMNS), status_log
    )


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a card's spend exceeded its credit limit."""
    status_log = CARD_STATUS_LOG.read(spark, data_dir)
    return accounts.find_monthly_limit_breaches(
        HISTORY.read(spark, data_dir), status_log
    )


def statement_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statement periods in which a card's spend exceeded its credit limit."""
    tables = (HISTORY, CARD_STATUS_LOG, CARD_BILLING)
    return accounts.find_statement_limit_breaches(
        *(table.read(spark, data_dir) for table in tables)
    )


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that exceed what the merchant ever charged the card."""
    return accounts.unbacked_refunds(HISTORY.read(spark, data_dir))


def card_block_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time taken to block each defrauded card and the losses during that time."""
    status_log = CARD_STATUS_LOG.read(spark, data_dir)
    return accounts.summarize_block_response(HISTORY.read(spark, data_dir), status_log)


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's fraud into episodes with their duration and loss."""
    return incidents.find_fraud_episodes(HISTORY.read(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per merchant, the cards that were defrauded soon after a transaction there."""
    return incidents.find_common_points_of_purchase(HISTORY.read(spark, data_dir))


def screening_rule_scores(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Compute precision and recall of the fraud rules against the labels."""
    return tuning.evaluate_rules(HISTORY.read(spark, data_dir), load_rules(rules_file))


def blocking_policy_backtest(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Backtest the benefit and cost of blocking cards for 1, 24 or 72 hours after an alert."""
    return blocking.backtest_card_blocks(
        HISTORY.read(spark, data_dir), load_rules(rules_file)
    )


def high_value_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each high-value threshold from 0 to 20000."""
    return tuning.compute_threshold_curve(HISTORY.read(spark, data_dir))


def fraud_known_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with point-in-time confirmed fraud counts by card and merchant."""
    return hindsight.compute_point_in_time_fraud_counts(
        HISTORY.read(spark, data_dir), LABEL_UPDATES.read(spark, data_dir)
    )
