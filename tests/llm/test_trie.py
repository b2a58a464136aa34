"""Test the prefix trie against a dict-based reference implementation. All chat turns are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsift.llm import trie
from cardsift.llm.grouping import rebatch_by_key
from cardsift.llm.tables import CONVERSATIONS
from cardsift.llm.trie import building, node_table
from cardsift.llm.trie.perfect_hash import PerfectHash
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows, session_setting

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *node_table.COUNT_COLUMNS)


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def collect_nodes(prefix_trie: trie.PrefixTrie) -> list[tuple]:
    conv_ids_by_end_node = defaultdict(list)
    for conv_id, node, _ in sorted(collect_rows(prefix_trie.endings)):
        conv_ids_by_end_node[node].append(conv_id)
    return [
        (*row, conv_ids_by_end_node[node])
        for node, *row in collect_rows(prefix_trie.nodes.select("node", *NODE_COLUMNS))
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_digests(count):
    digests = np.random.default_rng(0).integers(2**64, size=(count, 2), dtype=np.uint64)
    digests[: count // 2, 0] = 0
    table = PerfectHash(np.vstack([digests, digests]))
    assert sorted(table.slots(digests)) == list(range(count))
    for unknown_key in range(20):
        with pytest.raises(KeyError):
            table.slots(np.array([[1, unknown_key]], np.uint64))


def test_prefix_digest_collision_raises():
    columns = (
        *node_table.IDENTITY_COLUMNS,
        *node_table.DESCENDANT_COUNT_COLUMNS,
        "is_crowded",
        "is_owner",
        "may_be_leaf",
    )
    prefixes = {name: np.zeros(2, np.int64) for name in columns} | {
        "parent_low": np.arange(2)
    }
    with pytest.raises(node_table.DigestCollisionError):
        node_table.build_node_table(prefixes, band_turns=8)


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_rebatch_splits_only_at_key_boundaries(batch_rows):
    keys = [1] * 9 + [2, 3, 3] + [4] * 8 + [5]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    shards = [shard["key"].tolist() for shard in rebatch_by_key(batches, "key", 3)]
    assert sum(shards, []) == keys and len(shards) > 1
    assert all(left[-1] != right[0] for left, right in zip(shards, shards[1:]))


def test_small_trie_matches_hand_computed_nodes(spark):
    prompt = ("system", "be very kind")
    hello = ("user", "hello there")
    bye = ("user", "bye")
    chats = {
        4: [prompt, hello],
        2: [prompt, hello],
        3: [prompt, bye],
        1: [prompt],
        5: [bye],
    }
    ids_df = make_df(spark, "conv_id bigint", [(0,), (0,), (4,), (None,)])
    prefix_trie = trie.build_trie(
        make_df(spark, CONVERSATIONS.schema, make_turn_rows(chats)), ids_df
    )
    expected = [
        (0, 0, None, 6, 2, 3, 11, [0]),
        (1, 1, 0, 4, 2, 2, 11, [1]),
        (2, 2, 1, 2, 0, 1, 2, [2, 4]),
        (3, 2, 1, 1, 0, 1, 0, [3]),
        (5, 1, 0, 1, 0, 1, 0, [5]),
    ]
    assert_same_rows(collect_nodes(prefix_trie), expected)
    assert_same_rows(prefix_trie.redundant(), [(0,), (1,), (4,)])


def test_hot_prefixes_and_long_conversations_are_split_across_shards(
    spark, monkeypatch
):
    rng = random.Random(0)
    turns = [("user", "yes"), ("user", "no no"), ("assistant", "yes")]
    chats = {
        conv_id: rng.choices(turns, [5, 1, 1], k=rng.randint(1, 11))
        for conv_id in range(-20, 60)
    }
    chats |= dict.fromkeys(range(60, 90), [turns[1]] * 5) | {
        90: turns * 90,
        91: turns * 40,
    }
    max_subtree_sizes = []

    def record_max_subtree_size(sharded, band_turns, build=building._node_tables):
        max_subtree_sizes.append(
            sharded.groupBy("subtree").count().agg(F.max("count")).first()[0]
        )
        return build(sharded, band_turns)

    monkeypatch.setattr(building, "_node_tables", record_max_subtree_size)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        turns_df = make_df(spark, CONVERSATIONS.schema, make_turn_rows(chats))
        prefix_trie = trie.build_trie(turns_df, crowd=3, band_turns=4)
    assert_same_rows(collect_nodes(prefix_trie), plain.trie_nodes(chats))
    assert max(max_subtree_sizes) <= 3 * 4


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark, no_broadcast):
    long_text = "word " * 500_000
    rows = [
        *[(1, 5, "user", long_text + "a"), (1, None, None, None)],
        *[(2, -7, "", ""), (2, 0, "user", long_text + "b")],
        *[
            (3, 0, "a", "b:c"),
            (3, 0, "a", "b:c"),
            (4, 0, "a:b", "c"),
            (None, 0, "user", "lost"),
        ],
        *[
            (5, 1, "user", "x"),
            (5, 1, "user", "y"),
            (6, 2, "user", "y"),
            (6, 2, "user", "x"),
        ],
    ]
    chats = {
        1: [("", ""), ("user", long_text + "a")],
        2: [("", ""), ("user", long_text + "b")],
        3: [("a", "b:c")] * 2,
        4: [("a:b", "c")],
        **dict.fromkeys([5, 6], [("user", "x"), ("user", "y")]),
    }
    extra_columns = {
        name: lit("extra") for name in ("depth", "words", "high", "content", "before")
    }
    turns_df = with_conflicting_columns(
        make_df(spark, CONVERSATIONS.schema, rows)
    ).withColumns(extra_columns)
    assert_same_rows(collect_nodes(trie.build_trie(turns_df)), plain.trie_nodes(chats))


def test_empty_input_produces_no_root_node(spark):
    assert (
        collect_nodes(trie.build_trie(make_df(spark, CONVERSATIONS.schema, []))) == []
    )
