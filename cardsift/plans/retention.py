"""Erase cardholder PII for closed cards that are past the retention period."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from cardsift.functions.clock import utc_date
from cardsift.layout import UNKNOWN_COORDINATE, UNKNOWN_PLACE
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import checkpoint

RETENTION = timedelta(days=365)

TOKEN_PREFIX = "erased-"

# Replacement values for the columns that identify or locate a cardholder. Non-nullable columns
# get their standard placeholder.
ERASED_VALUES = {
    **dict.fromkeys(
        ("ssn", "first", "last", "gender", "street", "zip", "city_pop", "job", "dob")
    ),
    "city": UNKNOWN_PLACE,
    "lat": UNKNOWN_COORDINATE,
    "long": UNKNOWN_COORDINATE,
}


def get_retention_cutoff(
    status_log_df: DataFrame, as_of: date | None = None
) -> datetime:
    """Return the latest closure time that makes a card due for erasure on `as_of`.

    `as_of` defaults to the last day in the status log.
    """
    as_of_date = (
        as_of or status_log_df.agg(F.max(utc_date(col("effective_at")))).first()[0]
    )
    return datetime.combine(as_of_date or date(1970, 1, 1), time(), UTC) - RETENTION


def find_closed_cards(status_log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return cards whose latest event is a closure at or before `cutoff`, excluding reopened cards.

    Each card gets a `token` derived from that event's id. The token reveals nothing about the card
    number and can only be traced back to it with read access to the status log.
    """
    latest_event = F.max(struct("effective_at", "event_id", "status")).alias("last")
    token = concat(lit(TOKEN_PREFIX), col("last.event_id").cast("string"))
    return (
        status_log_df.groupBy("cc_num")
        .agg(latest_event)
        .filter((col("last.status") == "closed") & (col("last.effective_at") <= cutoff))
        .select("cc_num", token.alias("token"))
    )


def anonymize_cardholders(
    transactions_df: DataFrame, status_log_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Erase PII, tokenize the card number and set `erased` for cards closed by `cutoff`.

    All rows are returned. Amounts, labels, timestamps, merchants and states are preserved, so the
    main reports do not change. The input may be the output of an earlier run.
    """
    closed_cards_df = checkpoint(
        find_closed_cards(status_log_df, cutoff).withColumnRenamed("token", "_token")
    )
    should_erase = col("_token").isNotNull()
    replacements = {
        name: when(should_erase, lit(value)).otherwise(col(name))
        for name, value in ERASED_VALUES.items()
        if name in transactions_df.columns
    }
    replacements["cc_num"] = coalesce("_token", "cc_num")
    is_erased = (
        should_erase | col("erased")
        if "erased" in transactions_df.columns
        else should_erase
    )
    return (
        lookup_join(transactions_df, closed_cards_df, ["cc_num"])
        .withColumns(replacements)
        .select(*transactions_df.drop("erased").columns, is_erased.alias("erased"))
    )
