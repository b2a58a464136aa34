"""Entry points that run the fraud reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.config import load_rules, shipped
from cardsift.reports import (
    breakdowns,
    cards,
    estimates,
    extracts,
    geography,
    headline,
    merchants,
    trends,
)
from cardsift.sources.tables import HISTORY, LABEL_UPDATES, MERCHANT_REGISTRY


def fraud_by_custom_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by overnight, commuting and office hours."""
    period_map = load_rules(shipped("rules_shifts")).periods
    return headline.by_custom_period(HISTORY.read(spark, data_dir), period_map)


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by day, with a trailing seven-day fraud rate."""
    return trends.daily_trend(HISTORY.read(spark, data_dir))


def fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a category's fraud rate spiked above its prior four-week baseline."""
    return trends.detect_fraud_rate_spikes(HISTORY.read(spark, data_dir))


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by weekday and hour, covering all 168 hours of the week."""
    return trends.weekday_hour_grid(HISTORY.read(spark, data_dir))


def label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from transaction to fraud confirmation, by transaction month."""
    return trends.label_delay(
        HISTORY.read(spark, data_dir), LABEL_UPDATES.read(spark, data_dir)
    )


def restated_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's fraud count and rate before and after label updates."""
    label_updates = LABEL_UPDATES.read(spark, data_dir)
    return trends.restated_by_category(HISTORY.read(spark, data_dir), label_updates)


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by category, state and month, including all subtotals."""
    return breakdowns.cube(HISTORY.read(spark, data_dir))


def fraud_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by the cardholder's ten-year age band and gender."""
    return breakdowns.by_age_and_gender(HISTORY.read(spark, data_dir))


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute combinations in which fraud is frequent and concentrated."""
    return breakdowns.fraud_patterns(HISTORY.read(spark, data_dir))


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by the distance between the cardholder's home and the point of sale."""
    return geography.by_distance(HISTORY.read(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by point-of-sale location on a one-degree grid."""
    return geography.find_hotspots(HISTORY.read(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud count in each category."""
    return merchants.top_merchants(HISTORY.read(spark, data_dir))


def fraud_by_merchant_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by the merchant groups in the merchant registry."""
    registry = MERCHANT_REGISTRY.read(spark, data_dir)
    return merchants.by_owner(HISTORY.read(spark, data_dir), registry)


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of activity and fraud metrics per card."""
    return cards.build_card_profiles(HISTORY.read(spark, data_dir))


def multi_state_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that appear in multiple states."""
    return cards.multi_state_cards(HISTORY.read(spark, data_dir))


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the transactions labelled as fraud for investigation."""
    return extracts.fraud_rows(HISTORY.read(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of fraud and non-fraud transactions from every category."""
    return extracts.sample_for_review(HISTORY.read(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category and label."""
    return estimates.estimate_amount_quantiles(HISTORY.read(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active and defrauded cards per category and month."""
    return estimates.estimate_distinct_cards(HISTORY.read(spark, data_dir))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and merchants that account for at least 0.5% of all transactions."""
    return estimates.find_heavy_hitters(HISTORY.read(spark, data_dir))
