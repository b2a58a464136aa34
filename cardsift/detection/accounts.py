"""Check transactions against account status, credit limit and purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    last_day,
    least,
    lit,
    max_by,
    struct,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
)

from cardsift.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
)
from cardsift.functions.measures import cents, is_fraud, total
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_MERCHANT
from cardsift.operators import skew
from cardsift.operators.joins import lookup_join
from cardsift.operators.timeline import MAX, SUM, SkewAwareWindow
from cardsift.sources.workspace import checkpoint, materialize

ACTIVE = "active"


def find_inactive_card_transactions(
    transactions: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Return transactions made while the card was not active or had no logged status yet."""
    timestamped_df = transactions.filter(col(EVENT_TIME_COL).isNotNull()).select(
        "*", skew.origin()
    )
    status_events = _status_log_to_events(status_log, "status")
    combined_df = timestamped_df.unionByName(status_events, allowMissingColumns=True)
    window = SkewAwareWindow(combined_df, ["cc_num"], [EVENT_TIME_COL, skew.ORIGIN])
    status = coalesce("entry.status", lit("unknown"))
    return (
        window.as_of(timestamped_df, status_events, {"entry": MAX})
        .select(*transactions.columns, status.alias("status"), "entry.event_id")
        .filter(col("status") != ACTIVE)
    )


def find_monthly_limit_breaches(
    transactions: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Summarize, per card and month, purchases that left net spend above the credit limit.

    Uses the latest limit logged as of the purchase time; without one there is no breach.
    Rows are deduplicated on card, transaction ID, time and amount.
    """
    breaches = _find_limit_breaches(
        _select_distinct_payments(transactions).withColumn("billing_day", lit(1)),
        status_log,
    )
    month = substring(col("statement_start").cast("string"), 1, 7)
    return breaches.select("cc_num", month.alias("month"), *breaches.columns[2:])


def find_statement_limit_breaches(
    transactions: DataFrame, status_log: DataFrame, billing: DataFrame
) -> DataFrame:
    """Like `find_monthly_limit_breaches`, but reset spend at each card's statement start.

    The billing day comes from the card's valid record with the highest `billing_id` and defaults
    to the first of the month. In shorter months it is clamped to the last day.
    """
    valid_billing = billing.filter(col("billing_day").between(1, 31))
    billing_days = valid_billing.groupBy("cc_num").agg(
        max_by("billing_day", "billing_id").alias("billing_day")
    )
    billed_payments = lookup_join(
        _select_distinct_payments(transactions), checkpoint(billing_days), ["cc_num"]
    )
    return _find_limit_breaches(billed_payments.fillna({"billing_day": 1}), status_log)


def _select_distinct_payments(transactions: DataFrame) -> DataFrame:
    return (
        transactions.dropna(subset=[EVENT_TIME_COL])
        .select("cc_num", EVENT_TIME_COL, "trans_num", "amt")
        .distinct()
    )


def _find_limit_breaches(
    billed_payments: DataFrame, status_log: DataFrame
) -> DataFrame:
    event_time = col(EVENT_TIME_COL)
    payments = materialize(billed_payments)
    spend_events = payments.withColumn("spent", cents(col("amt")))
    # Reset the running total at each statement start by subtracting the previous statement's spend.
    next_start = timestamp_seconds(
        unix_date(_statement_start_date(later=1)).cast("bigint") * SECONDS_PER_DAY
    )
    reset_events = spend_events.groupBy("cc_num", next_start.alias(EVENT_TIME_COL)).agg(
        (-F.sum("spent")).alias("spent")
    )
    limit_events = _status_log_to_events(
        status_log.dropna(subset=["credit_limit"]), "credit_limit"
    )
    events = spend_events.select(reset_events.columns).union(checkpoint(reset_events))
    events = events.unionByName(limit_events, allowMissingColumns=True)
    reference_df = payments.unionByName(limit_events, allowMissingColumns=True)
    excess = col("spent") / 100 - col("entry.credit_limit")
    return (
        SkewAwareWindow(reference_df, ["cc_num"], [EVENT_TIME_COL, "trans_num", "amt"])
        .as_of(payments.filter(col("amt") > 0), events, {"spent": SUM, "entry": MAX})
        .filter(excess > 0)
        .groupBy("cc_num", _statement_start_date().alias("statement_start"))
        .agg(
            F.min(event_time).alias("first_over_at"),
            count("*").alias("purchases_over"),
            F.max(excess).alias("largest_excess"),
        )
    )


def _statement_start_date(later: int = 0) -> Column:
    """Return the start date of the row's statement, shifted forward by `later` billing cycles."""
    event_date = utc_date(col(EVENT_TIME_COL))

    def get_billing_date(month_offset: Column | int) -> Column:
        month_start = add_months(trunc(event_date, "month"), month_offset)
        return least(
            date_add(month_start, col("billing_day") - 1), last_day(month_start)
        )

    return get_billing_date(
        when(event_date >= get_billing_date(0), later).otherwise(later - 1)
    )


def unbacked_refunds(transactions: DataFrame) -> DataFrame:
    """Return refunds that leave a merchant's total refunds to a card above its total charges.

    This is how staff or a compromised terminal divert money to their own card. Refunds of purchases
    that predate the stored history look the same, so the earliest results may be false positives.
    """
    key_cols = ["cc_num", "merchant"]
    order_cols = [EVENT_TIME_COL, "trans_num", "amt"]
    is_valid = col(EVENT_TIME_COL).isNotNull() & (col("merchant") != UNKNOWN_MERCHANT)
    valid_df = transactions.filter(is_valid).select(*key_cols, *order_cols)
    is_refund = col("amt") < 0
    # Few card-merchant pairs have a refund, so filter to those before sorting.
    refunded_keys = checkpoint(valid_df.filter(is_refund).select(*key_cols).distinct())
    payments = checkpoint(
        lookup_join(valid_df, refunded_keys, key_cols, "left_semi").distinct()
    )
    balance_events = payments.withColumn("balance_cents", cents(col("amt")))
    window = SkewAwareWindow(payments, key_cols, order_cols)
    refunds = window.as_of(
        payments.filter(is_refund), balance_events, {"balance_cents": SUM}
    )
    return refunds.filter(col("balance_cents") < 0)


def summarize_block_response(
    transactions: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Return when each defrauded card was first blocked, and the loss before and after.

    If a card was already inactive at its first fraud, the status record then in effect gives
    `stopped_at`, and `hours_to_stop` is zero. If it was never blocked, both are null and all loss
    goes to `loss_before_stop`. Rows are deduplicated on card, transaction ID, time and amount.
    """
    event_time = col(EVENT_TIME_COL)
    amt = col("amt")
    stopped_at = col("stopped_at")
    fraud_df = transactions.filter(is_fraud() & event_time.isNotNull())
    fraud_df = checkpoint(
        fraud_df.select("cc_num", "trans_num", EVENT_TIME_COL, "amt").distinct()
    )
    first_fraud_df = checkpoint(
        fraud_df.groupBy("cc_num").agg(F.min(event_time).alias("first_fraud_at"))
    )
    is_after_fraud = col("effective_at") > col("first_fraud_at")
    status_at_fraud = F.max(
        when(~is_after_fraud, struct("effective_at", "event_id", "status"))
    )
    prior_block_at = when(
        status_at_fraud["status"] != ACTIVE, status_at_fraud["effective_at"]
    )
    next_block_at = F.min(
        when(is_after_fraud & (col("status") != ACTIVE), col("effective_at"))
    )
    block_times = (
        lookup_join(status_log, first_fraud_df, ["cc_num"], "inner")
        .groupBy("cc_num")
        .agg(coalesce(prior_block_at, next_block_at).alias("stopped_at"))
    )
    seconds_to_block = seconds_between(least(F.min(event_time), stopped_at), stopped_at)
    return (
        lookup_join(fraud_df, checkpoint(block_times), ["cc_num"])
        .groupBy("cc_num", "stopped_at")
        .agg(
            F.min(event_time).alias("first_fraud_at"),
            (seconds_to_block / SECONDS_PER_HOUR).alias("hours_to_stop"),
            total(amt, where=stopped_at.isNull() | (event_time < stopped_at)).alias(
                "loss_before_stop"
            ),
            total(amt, where=event_time >= stopped_at).alias("loss_after_stop"),
        )
    )


def _status_log_to_events(status_log: DataFrame, value_col: str) -> DataFrame:
    """Convert log rows to events whose max `entry` is the latest, with ties going to the highest ID."""
    entry = struct("effective_at", "event_id", value_col)
    return status_log.select(
        "cc_num", col("effective_at").alias(EVENT_TIME_COL), entry.alias("entry")
    )
