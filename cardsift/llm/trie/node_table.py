"""Build the nodes of one shard as flat arrays, with one slot per distinct prefix.

A shard contains complete paths within a depth band, so a node's parent is in the same shard unless
the node is a band root.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from cardsift.llm.trie.perfect_hash import PerfectHash
from cardsift.llm.trie.prefixes import DIGEST_COLUMNS, PARENT_DIGEST_COLUMNS

# Identity columns are equal in every shard containing a node; counts are summed across shards.
IDENTITY_COLUMNS = [
    *DIGEST_COLUMNS,
    *PARENT_DIGEST_COLUMNS,
    "depth",
    "words",
    "conv_id",
    "parent_conv_id",
]
DESCENDANT_COUNT_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
COUNT_COLUMNS = ["n_convs", *DESCENDANT_COUNT_COLUMNS]
SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in IDENTITY_COLUMNS + COUNT_COLUMNS),
        "is_crowded boolean",
    ]
)


class DigestCollisionError(RuntimeError):
    """Raised when two different prefixes have the same digest."""


def build_node_table(
    steps: Mapping[str, np.ndarray], band_turns: int
) -> pa.RecordBatch:
    """Aggregate `steps` into one row per distinct digest, with this shard's counts.

    In addition to the columns from `prefixes`, each step has `DESCENDANT_COUNT_COLUMNS` from deeper
    bands and three flags: `is_crowded` (the node is hot and spans several shards), `is_owner` (this
    shard counts the node itself) and `may_be_leaf` (the node is a leaf candidate).
    """
    table = PerfectHash(digests := _stack_digests(steps, DIGEST_COLUMNS))
    slots = table.slots(digests)
    nodes = _scatter_to_slots(steps, slots, len(table))
    is_owned = nodes.pop("is_owner")

    levels = nodes["depth"] % band_turns
    parents = np.full(len(table), -1)
    parents[levels > 0] = table.slots(
        _stack_digests(nodes, PARENT_DIGEST_COLUMNS)[levels > 0]
    )
    np.add.at(nodes["n_children"], parents[(levels > 0) & is_owned], 1)
    nodes["n_leaves"] += (
        is_owned & nodes.pop("may_be_leaf") & (nodes["n_children"] == 0)
    )
    nodes["saved_tokens"] += (nodes["n_convs"] - is_owned) * nodes["words"]

    slots_by_level = np.split(np.argsort(levels), np.cumsum(np.bincount(levels))[:-1])
    for level_slots in reversed(slots_by_level[1:]):
        for totals in (nodes["n_leaves"], nodes["saved_tokens"]):
            np.add.at(totals, parents[level_slots], totals[level_slots])

    nodes["parent_conv_id"] = pa.array(nodes["conv_id"][parents], mask=levels == 0)
    return pa.record_batch(
        {
            name: nodes[name]
            for name in (*IDENTITY_COLUMNS, *COUNT_COLUMNS, "is_crowded")
        }
    )


def _scatter_to_slots(
    steps: Mapping[str, np.ndarray], slots: np.ndarray, size: int
) -> dict:
    nodes = {name: np.zeros(size, values.dtype) for name, values in steps.items()}
    for name in (
        *DIGEST_COLUMNS,
        *PARENT_DIGEST_COLUMNS,
        "depth",
        "words",
        "is_crowded",
        "may_be_leaf",
    ):
        nodes[name][slots] = steps[name]
        if (nodes[name][slots] != steps[name]).any():
            raise DigestCollisionError(f"prefixes with one digest differ in {name}")
    nodes["conv_id"][slots] = steps["conv_id"]
    np.minimum.at(nodes["conv_id"], slots, steps["conv_id"])
    nodes["is_owner"][slots[steps["is_owner"]]] = True
    nodes["n_convs"] = np.bincount(slots, minlength=size)
    for name in DESCENDANT_COUNT_COLUMNS:
        np.add.at(nodes[name], slots, steps[name])
    return nodes


def _stack_digests(
    columns: Mapping[str, np.ndarray], digest_cols: Sequence[str]
) -> np.ndarray:
    return np.column_stack([columns[name] for name in digest_cols]).view(np.uint64)
