"""Rule-based fraud flags: high value, fast transactions and multi-state use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardsift.config import Rules
from cardsift.layout import UNKNOWN_PLACE
from cardsift.operators.joins import lookup_join
from cardsift.operators.timeline import (
    MAX,
    MIN,
    PREVIOUS,
    SkewAwareWindow,
    MergeableAggregate,
)
from cardsift.sources.workspace import checkpoint

HIGH_VALUE_FLAG = "possible_fraud_high_value"
FAST_TRANSACTIONS_FLAG = "possible_fraud_fast_transactions"
MULTI_STATE_FLAG = "possible_fraud_multi_state"
FLAGS = (HIGH_VALUE_FLAG, FAST_TRANSACTIONS_FLAG, MULTI_STATE_FLAG)


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def known_state(placeholder: str = UNKNOWN_PLACE) -> Column:
    """Return `state`, or null for the placeholder so that it does not count as another state."""
    return when(col("state") != placeholder, col("state"))


def has_multiple_states(placeholder: str = UNKNOWN_PLACE) -> Column:
    """Return an aggregate that is true if a card's rows contain more than one known state."""
    return F.min(known_state(placeholder)) != F.max(known_state(placeholder))


def with_time_diff(
    df: DataFrame,
    ties: Sequence[str] = ("trans_num",),
    distinct: bool = False,
    card_aggs: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add `time_diff`, the seconds since the card's previous row by `unix_time`, then by `ties`.

    It is null for a card's first row. Rows with a null time get null and are never a previous row.
    Set `distinct` to drop exact duplicates, which otherwise look like instant repeat transactions.
    Each column in `card_aggs` is replaced with its per-card minimum or maximum.
    """
    lagged_df = SkewAwareWindow(df, ["cc_num"], ["unix_time", *ties]).with_previous(
        df, distinct, card_aggs
    )
    time_diff = col("unix_time").cast("bigint") - col(PREVIOUS)["unix_time"]
    return lagged_df.withColumn("time_diff", time_diff).drop(PREVIOUS)


def add_flags(df: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate if the duplicate check is enabled, and add a flag for each enabled fraud rule.

    Steps that need a card's rows in the same partition share one shuffle.
    """
    flags, card_aggs = {}, {}
    if rules.high_value_threshold is not None:
        flags[HIGH_VALUE_FLAG] = col("amt") > rules.high_value_threshold
    if rules.fast_seconds is not None:
        flags[FAST_TRANSACTIONS_FLAG] = col("time_diff") < rules.fast_seconds
    if rules.multi_state_check:
        flags[MULTI_STATE_FLAG] = col("lowest_state") != col("highest_state")
        card_aggs = {"lowest_state": MIN, "highest_state": MAX}

    state = known_state(rules.defaults.get("state", UNKNOWN_PLACE))
    enriched_df = df.withColumns(dict.fromkeys(card_aggs, state))
    if FAST_TRANSACTIONS_FLAG in flags:
        ties = [name for name in ("trans_num", "amt", "is_fraud") if name in df.columns]
        enriched_df = with_time_diff(
            enriched_df, ties, rules.duplicate_check, card_aggs
        )
    else:
        enriched_df = (
            _with_card_extremes(enriched_df, card_aggs) if card_aggs else enriched_df
        )
        enriched_df = enriched_df.distinct() if rules.duplicate_check else enriched_df
    flagged_df = enriched_df.withColumns(
        {name: as_flag(condition) for name, condition in flags.items()}
    )
    return flagged_df.drop("time_diff", *card_aggs)


def _with_card_extremes(
    df: DataFrame, card_aggs: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Replace each column in `card_aggs` with its per-card min or max, without ordering the rows."""
    card_stats_df = df.groupBy("cc_num").agg(
        *(agg.aggregate(name).alias(name) for name, agg in card_aggs.items())
    )
    return lookup_join(
        df.drop(*card_aggs), checkpoint(card_stats_df), ["cc_num"]
    ).select(*df.columns)
