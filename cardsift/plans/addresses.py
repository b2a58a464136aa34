"""Build each cardholder's address history (SCD Type 2) from the addresses on their transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cardsift.layout import EVENT_TIME_COL, UNKNOWN_PLACE
from cardsift.operators.timeline import PREVIOUS, SUM, SkewAwareWindow
from cardsift.sources.workspace import checkpoint, materialize


def build_address_history(transactions_df: DataFrame) -> DataFrame:
    """Return one row per card and address version, valid from when it is first seen until the next.

    Returning to an earlier address creates a new version. If several addresses share a timestamp,
    the greatest by street and state is used.
    """
    valid_df = transactions_df.dropna(subset=[EVENT_TIME_COL, "street"]).filter(
        col("state") != UNKNOWN_PLACE
    )
    address = struct("street", "state")
    addresses_df = materialize(
        valid_df.groupBy("cc_num", EVENT_TIME_COL)
        .agg(F.max(address).alias("address"))
        .select("cc_num", EVENT_TIME_COL, "address.*")
    )
    card_window = SkewAwareWindow(
        addresses_df, ["cc_num"], [EVENT_TIME_COL, "street", "state"]
    )
    address_changed = ~address.eqNullSafe(col(PREVIOUS).dropFields(EVENT_TIME_COL))
    changes_df = checkpoint(
        card_window.with_previous(addresses_df).filter(address_changed).drop(PREVIOUS)
    )
    numbered_df = card_window.with_running(
        changes_df.withColumn("version", lit(1)), {"version": SUM}
    )
    versions_df = checkpoint(numbered_df)
    valid_to_df = versions_df.select(
        "cc_num",
        (col("version") - 1).alias("version"),
        col(EVENT_TIME_COL).alias("valid_to"),
    )
    return versions_df.join(valid_to_df, ["cc_num", "version"], "left").select(
        "cc_num",
        col("version").cast("int"),
        "street",
        "state",
        col(EVENT_TIME_COL).alias("valid_from"),
        "valid_to",
    )
