"""Propagate fraud risk over the bipartite graph of cards and merchants."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, broadcast, col, lit

from cardsift.functions.measures import is_fraud
from cardsift.layout import UNKNOWN_MERCHANT
from cardsift.operators.joins import SaltedRows, fits_broadcast
from cardsift.sources.workspace import checkpoint, materialize, release_materialized


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.5
) -> DataFrame:
    """Compute a risk score from 0 to 1 for each card and merchant that has a neighbour.

    A card's base risk is 1 if it has fraud, else 0. Each iteration sets a merchant's risk to the
    mean risk of its cards, then sets a card's risk to a weighted average of its merchants' mean
    risk (weight `damping`) and its base risk (weight `1 - damping`).
    """
    if iterations < 1:
        raise ValueError("risk needs at least one pass to reach the merchants")
    # Fraud at an unknown merchant counts towards the card's base risk but creates no edge.
    card_merchants_df = materialize(
        transactions.groupBy("cc_num", "merchant").agg(
            bool_or(is_fraud()).alias("fraud")
        )
    )
    edges = card_merchants_df.filter(col("merchant") != UNKNOWN_MERCHANT).drop("fraud")
    base_risk_df = checkpoint(
        card_merchants_df.groupBy("cc_num").agg(
            bool_or("fraud").cast("double").alias("base")
        )
    )
    prev_cards_df = cards_df = base_risk_df.select("cc_num", col("base").alias("risk"))
    merchant_nodes_df = checkpoint(
        edges.select("merchant", lit(0.0).alias("risk")).distinct()
    )
    updated_risk = (1 - damping) * col("base") + damping * col("risk")
    with (
        _neighbour_mean_step(
            edges, cards_df, "cc_num", "merchant"
        ) as propagate_to_merchants,
        _neighbour_mean_step(
            edges, merchant_nodes_df, "merchant", "cc_num"
        ) as propagate_to_cards,
    ):
        for _ in range(iterations):
            merchants_df = propagate_to_merchants(cards_df)
            propagated_df = propagate_to_cards(merchants_df).join(
                base_risk_df, "cc_num"
            )
            # The final merchant risks depend on the previous card risks, so release one iteration late.
            release_materialized(prev_cards_df)
            prev_cards_df, cards_df = cards_df, materialize(
                propagated_df.select("cc_num", updated_risk.alias("risk"))
            )
    result_dfs = [
        nodes_df.select(lit(kind).alias("kind"), col(id_col).alias("name"), "risk")
        for kind, id_col, nodes_df in (
            ("card", "cc_num", cards_df),
            ("merchant", "merchant", merchants_df),
        )
    ]
    return result_dfs[0].unionByName(result_dfs[1])


@contextmanager
def _neighbour_mean_step(
    edges: DataFrame, like: DataFrame, source: str, target: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes the mean risk of each `target` node's `source` neighbours.

    The nodes are the same in every iteration, so their size is checked once, using `like`. If they
    are too large to broadcast, the edges are partitioned and cached so only the risks are shuffled.
    """

    def mean_risk(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy(target).agg(avg("risk").alias("risk"))

    if fits_broadcast(like):
        yield lambda risk_df: mean_risk(edges.join(broadcast(risk_df), source))
        return
    salted_edges = SaltedRows(edges, [source]).keep_partitioned()
    try:
        yield lambda risk_df: mean_risk(salted_edges.join(risk_df, "inner"))
    finally:
        salted_edges.rows.unpersist()
