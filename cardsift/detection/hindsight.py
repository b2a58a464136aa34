"""Point-in-time fraud counts, for backtesting rules without label leakage.

Stored labels were often assigned weeks after the purchase, so evaluating a rule on them overstates
its performance. Only label updates received before each purchase are used here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from cardsift.functions.clock import next_microsecond
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_MERCHANT
from cardsift.operators.joins import lookup_join
from cardsift.operators.timeline import MAX, SUM, SkewAwareWindow
from cardsift.sources.workspace import materialize, release_materialized

_TRANSACTION_COLUMNS = ("trans_num", "cc_num", "merchant", EVENT_TIME_COL)


def compute_point_in_time_fraud_counts(
    history: DataFrame, label_updates: DataFrame
) -> DataFrame:
    """Count prior transactions and confirmed frauds as of each distinct timestamped transaction.

    Both counts are computed per card and per merchant; merchant counts are null for the unknown
    merchant. Each transaction increments one running count, and each label change adjusts the other
    by one. This avoids a self-join between transactions and their predecessors.
    """
    transactions = materialize(
        history.select(*_TRANSACTION_COLUMNS).dropna(subset=[EVENT_TIME_COL]).distinct()
    )
    label_changes = get_fraud_label_changes(label_updates)
    effective_at = greatest(EVENT_TIME_COL, "received_at").alias(EVENT_TIME_COL)
    label_events = materialize(
        lookup_join(transactions, label_changes, ["trans_num"], "inner").select(
            "cc_num", "merchant", effective_at, col("step").alias("confirmed")
        )
    )
    release_materialized(label_changes)
    events = transactions.withColumn("earlier", lit(1)).unionByName(
        label_events, allowMissingColumns=True
    )
    result_df = transactions
    for key_col, prefix in (("cc_num", "card"), ("merchant", "merchant")):
        result_df = _add_prior_counts(result_df, transactions, events, key_col, prefix)
    is_known_merchant = col("merchant") != UNKNOWN_MERCHANT
    merchant_cols = ("merchant_earlier", "merchant_confirmed")
    return result_df.withColumns(
        {name: when(is_known_merchant, col(name)) for name in merchant_cols}
    )


def get_fraud_label_changes(label_updates: DataFrame) -> DataFrame:
    """Return when each `trans_num` was confirmed as fraud (`step` 1) or cleared again (`step` -1).

    Among the updates received so far, the one with the latest `decided_at` takes precedence.
    """
    latest_label = F.max(struct("decided_at", "update_id", "is_fraud")).alias("verdict")
    valid_updates = label_updates.dropna(subset=["trans_num", "is_fraud"])
    received_labels = materialize(
        valid_updates.groupBy("trans_num", "received_at").agg(latest_label)
    )
    window = SkewAwareWindow(received_labels, ["trans_num"], ["received_at"])
    with_prior_df = window.with_earlier(
        received_labels.withColumn("before", col("verdict")), {"before": MAX}
    )
    previous_flag, current_flag = (
        label["is_fraud"].eqNullSafe(1).cast("int")
        for label in (col("before"), greatest("before", "verdict"))
    )
    label_changes = materialize(
        with_prior_df.filter(current_flag != previous_flag).select(
            "trans_num", "received_at", (current_flag - previous_flag).alias("step")
        )
    )
    release_materialized(received_labels)
    return label_changes


def _add_prior_counts(
    df: DataFrame, reference_df: DataFrame, events: DataFrame, key_col: str, prefix: str
) -> DataFrame:
    """Add `<prefix>_earlier` and `<prefix>_confirmed` from the key's strictly earlier events."""
    count_cols = {
        f"{prefix}_{name}": col(name).cast("bigint")
        for name in ("earlier", "confirmed")
    }
    shifted_events = events.withColumns(
        {EVENT_TIME_COL: next_microsecond(col(EVENT_TIME_COL)), **count_cols}
    )
    tiebreakers = [
        column
        for column in _TRANSACTION_COLUMNS
        if column not in (key_col, EVENT_TIME_COL)
    ]
    result_df = SkewAwareWindow(
        reference_df, [key_col], [EVENT_TIME_COL, *tiebreakers]
    ).as_of(df, shifted_events, dict.fromkeys(count_cols, SUM))
    return result_df.fillna(0, list(count_cols))
