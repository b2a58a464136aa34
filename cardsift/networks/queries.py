"""Entry points that run the network analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.networks import cards, risk
from cardsift.sources.tables import CARD_STATUS_LOG, HISTORY


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards that share cardholders or addresses, which may be fraud rings."""
    return cards.find_linked_groups(HISTORY.read(spark, data_dir))


def card_reissue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each card back through its reissues and count the fraud on its earlier numbers."""
    status_log = CARD_STATUS_LOG.read(spark, data_dir)
    return cards.trace_reissue_chains(status_log, HISTORY.read(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and merchants by their graph proximity to known fraud."""
    return risk.propagate_risk(HISTORY.read(spark, data_dir))
