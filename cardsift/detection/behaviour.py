"""Behavioural fraud signals based on a card's prior transactions.

Trailing windows are computed as running totals: each row is added at its event time and subtracted
when it expires. The cost is independent of the number of rows in the window, whereas Spark's
sliding frames re-aggregate the whole frame for each row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from cardsift.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    next_microsecond,
    add_seconds,
)
from cardsift.functions.measures import cents
from cardsift.functions.parsing import is_finite
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.joins import lookup_join
from cardsift.operators.timeline import MAX, PREVIOUS, SUM, SkewAwareWindow
from cardsift.sources.workspace import checkpoint, materialize

# Trailing window lengths for `velocity`, in seconds, keyed by output column suffix.
VELOCITY_WINDOWS = {"1h": SECONDS_PER_HOUR, "24h": SECONDS_PER_DAY}

# Together with `cc_num`, these columns uniquely identify a payment.
_PAYMENT_COLUMNS = (EVENT_TIME_COL, "trans_num", "amt")


def velocity(
    transactions: DataFrame, windows: Mapping[str, int] = VELOCITY_WINDOWS
) -> DataFrame:
    """Return each payment with its card's payment count and spend in cents over trailing windows.

    Each window ends at the payment's timestamp and includes all payments at that timestamp.
    """
    timestamped_df = _select_timestamped_transactions(transactions)
    payments = materialize(timestamped_df.distinct())
    metrics = {"count": lit(1).cast("bigint"), "cents": cents(col("amt"))}

    def build_event(offset_seconds: int, signs: Mapping[str, int]) -> Column:
        deltas = (
            (value * signs.get(window, 0)).alias(f"{metric}_{window}")
            for window in windows
            for metric, value in metrics.items()
        )
        return struct(
            add_seconds(col(EVENT_TIME_COL), offset_seconds).alias(EVENT_TIME_COL),
            *deltas,
        )

    entry_event = build_event(0, dict.fromkeys(windows, 1))
    expiry_events = (
        build_event(seconds, {window: -1}) for window, seconds in windows.items()
    )
    events = payments.select("cc_num", inline(array(entry_event, *expiry_events)))
    aggs = dict.fromkeys(events.drop("cc_num", EVENT_TIME_COL).columns, SUM)
    return _build_timeline(payments, events).as_of(payments, events, aggs)


def card_testing(
    transactions: DataFrame,
    test_below: float = 3,
    large_from: float = 100,
    min_tests: int = 2,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return large payments preceded by small test charges, used to verify a stolen card.

    Test charges count from `within_seconds` before the payment (inclusive) to its time (exclusive).
    """
    amt = col("amt")
    event_time = col(EVENT_TIME_COL)
    is_test = (amt > 0) & (amt < test_below)
    is_large = amt >= large_from
    payments = checkpoint(
        _select_timestamped_transactions(transactions)
        .filter(is_test | is_large)
        .distinct()
    )

    def expires_at(test_time: Column) -> Column:
        return next_microsecond(add_seconds(test_time, within_seconds))

    window = _build_timeline(
        payments,
        payments.filter(is_test).withColumn(EVENT_TIME_COL, expires_at(event_time)),
    )
    test_charges = checkpoint(window.with_previous(payments.filter(is_test)))

    def build_event(
        timestamp: Column, delta: int = 0, oldest_time: Column | None = None
    ) -> Column:
        first_test_at = lit(oldest_time).cast("timestamp").alias("first_test_at")
        return struct(
            timestamp.alias(EVENT_TIME_COL),
            lit(delta).alias("test_charges"),
            first_test_at,
        )

    # A test charge becomes the oldest in the window when the previous one expires.
    oldest_from = coalesce(expires_at(col(PREVIOUS)[EVENT_TIME_COL]), event_time)
    event_structs = (
        build_event(next_microsecond(event_time), +1),
        build_event(expires_at(event_time), -1),
        build_event(oldest_from, oldest_time=event_time),
    )
    events = test_charges.select("cc_num", inline(array(*event_structs)))
    aggs = {"test_charges": SUM, "first_test_at": MAX}
    large_payments = window.as_of(payments.filter(is_large), events, aggs)
    return large_payments.filter(col("test_charges") >= min_tests)


def find_amount_anomalies(
    transactions: DataFrame, min_prior_count: int = 10, z_threshold: float = 3
) -> DataFrame:
    """Return rows whose amount has a z-score above `z_threshold` against the card's prior amounts.

    Amounts are summed as offsets from the card's first amount. This keeps the variance numerically
    stable for large, similar values, and exactly zero when they are all equal.
    """
    timestamped_df = transactions.filter(col(EVENT_TIME_COL).isNotNull())
    first_amounts = timestamped_df.groupBy("cc_num").agg(
        F.min(struct(EVENT_TIME_COL, "amt"))["amt"].alias("first_amt")
    )
    offset = col("amt") - col("first_amt")
    moment_aggs = {
        "count": F.count("*"),
        "offsets": F.sum(offset),
        "squares": F.sum(offset * offset),
    }
    moments = materialize(
        lookup_join(
            timestamped_df.select("cc_num", EVENT_TIME_COL, "amt"),
            checkpoint(first_amounts),
            ["cc_num"],
            "inner",
        )
        .groupBy("cc_num", EVENT_TIME_COL, "first_amt")
        .agg(
            F.max("amt").alias("top_amt"),
            *(agg.alias(name) for name, agg in moment_aggs.items()),
        )
    )
    window = SkewAwareWindow(moments, ["cc_num"], [EVENT_TIME_COL])
    prior_moments = window.with_earlier(
        moments, dict.fromkeys(moment_aggs, SUM)
    ).filter(col("count") >= min_prior_count)
    count = col("count")
    offset_sum = col("offsets")
    variance = try_divide(col("squares") - offset_sum * offset_sum / count, count - 1)
    baselines = prior_moments.select(
        "cc_num",
        EVENT_TIME_COL,
        "top_amt",
        count.alias("past_count"),
        (col("first_amt") + offset_sum / count).alias("past_mean"),
        when((variance > 0) & is_finite(variance), sqrt(variance)).alias("past_stddev"),
    )

    def z_score(amount_col: str) -> Column:
        return (col(amount_col) - col("past_mean")) / col("past_stddev")

    candidates = checkpoint(baselines.filter(z_score("top_amt") > z_threshold))
    return (
        lookup_join(timestamped_df, candidates, ["cc_num", EVENT_TIME_COL], "inner")
        .select(
            *timestamped_df.columns,
            "past_count",
            "past_mean",
            z_score("amt").alias("z_score"),
        )
        .filter(col("z_score") > z_threshold)
    )


def _build_timeline(payments: DataFrame, events: DataFrame) -> SkewAwareWindow:
    """Build a per-card window whose range boundaries account for both payments and events.

    After a burst, events cluster in time ranges with no payments and would otherwise cause skew.
    """
    combined_df = payments.unionByName(
        events.select("cc_num", EVENT_TIME_COL), allowMissingColumns=True
    )
    return SkewAwareWindow(combined_df, ["cc_num"], _PAYMENT_COLUMNS)


def _select_timestamped_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col(EVENT_TIME_COL).isNotNull()).select(
        "cc_num", "trans_num", EVENT_TIME_COL, "amt"
    )
