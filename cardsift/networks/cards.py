"""Find cards related by a shared cardholder, a shared address or a reissue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from cardsift.functions.measures import is_fraud
from cardsift.operators.graph import find_connected_components, resolve_roots
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import checkpoint, materialize


def find_linked_groups(transactions: DataFrame) -> DataFrame:
    """Assign each card to its connected component, linking cards that share an `ssn` or address.

    The group ID is the smallest card number in the component. Cards that share an attribute are
    linked only to the smallest of them, so the edge count stays linear in the number of cards.
    """
    has_fraud = bool_or(is_fraud()).alias("fraud")
    holders_df = materialize(
        transactions.groupBy("cc_num", "ssn", "street", "zip").agg(has_fraud)
    )
    ssn_key = concat(lit("ssn "), "ssn")
    address_key = concat(lit("address "), col("zip").cast("string"), lit(" "), "street")
    link_keys_df = holders_df.select(
        "cc_num", explode(array(ssn_key, address_key)).alias("trait")
    ).dropna()
    shared_keys_df = (
        link_keys_df.groupBy("trait")
        .agg(F.min("cc_num").alias("smallest"), F.max("cc_num").alias("largest"))
        .filter(col("smallest") != col("largest"))
        .drop("largest")
    )
    edges = lookup_join(
        link_keys_df, checkpoint(shared_keys_df), ["trait"], "inner"
    ).select("cc_num", "smallest")
    components_df = find_connected_components(edges).withColumnRenamed("node", "cc_num")
    cards_df = checkpoint(
        holders_df.groupBy("cc_num")
        .agg(bool_or("fraud").alias("fraud"))
        .join(components_df, "cc_num", "left")
        .select("cc_num", "fraud", coalesce("root", "cc_num").alias("group_id"))
    )
    groups_df = cards_df.groupBy("group_id").agg(
        count("*").alias("group_cards"), count_if("fraud").alias("group_fraud_cards")
    )
    members_df = lookup_join(cards_df, checkpoint(groups_df), ["group_id"], "inner")
    return members_df.select("cc_num", *groups_df.columns)


def trace_reissue_chains(status_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each logged card's original number, reissue count and fraud count on earlier numbers.

    A card's predecessor is its first non-null `previous_cc_num` in the log. If the chain of
    predecessors leads into a cycle, all three values are null.
    """
    reissue_event_id = when(col("previous_cc_num").isNotNull(), col("event_id"))
    cards_df = checkpoint(
        status_log.groupBy(col("cc_num").alias("node")).agg(
            min_by("previous_cc_num", reissue_event_id).alias("parent")
        )
    )
    fraud_counts_df = (
        transactions.filter(is_fraud()).groupBy(col("cc_num").alias("parent")).count()
    )
    edges = lookup_join(
        cards_df.dropna(), checkpoint(fraud_counts_df), ["parent"]
    ).select("node", "parent", coalesce("count", lit(0)).alias("weight"))
    is_original = col("parent").isNull()
    return cards_df.join(resolve_roots(edges), "node", "left").select(
        col("node").alias("cc_num"),
        when(is_original, col("node")).otherwise(col("origin")).alias("first_cc_num"),
        when(is_original, 0).otherwise(col("hops")).cast("int").alias("reissues"),
        when(is_original, 0).otherwise(col("weight")).alias("earlier_fraud"),
    )
