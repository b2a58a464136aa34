"""Build a prefix trie by splitting it into bounded-size shards and merging their node tables.

A node shared by many conversations, such as a common system prompt, is a hot node (`is_crowded`).
Each conversation is sharded by its first non-hot node, so that node's entire subtree is colocated
in one shard. Hot nodes span multiple shards and their partial counts are summed. The shard with
the lowest `conv_id` counts the node itself; the others count only their additional contributions.

Very long conversations are split into depth bands, which are sharded independently. Deeper bands
are aggregated first, and their counts are propagated to the last step of the preceding band.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    lower,
    lpad,
    when,
    xxhash64,
)

from cardsift.functions.measures import sum_aggs
from cardsift.llm.expressions import integer_divide
from cardsift.llm.grouping import rebatch_by_key
from cardsift.llm.trie.node_table import (
    DESCENDANT_COUNT_COLUMNS,
    COUNT_COLUMNS,
    IDENTITY_COLUMNS,
    SCHEMA,
    build_node_table,
)
from cardsift.llm.trie.prefixes import DIGEST_COLUMNS, PARENT_DIGEST_COLUMNS, prefixes
from cardsift.llm.workers import Batches, map_batches
from cardsift.operators.joins import lookup_join
from cardsift.operators.timeline import SUM, SkewAwareWindow
from cardsift.sources.workspace import materialize, only_result, release_materialized

HOT_NODE_THRESHOLD = 128
TURNS_PER_BAND = 1024

_STEPS_PER_SHARD = 2**17


@dataclass(frozen=True)
class PrefixTrie:
    nodes: DataFrame
    """One row per distinct turn prefix. A node's members are the conversations with that prefix.

    `node` and `parent` are digests, `depth` is the number of turns and `words` is the word count of
    the last turn. `conv_id` is the lowest member ID, which can be used to look up the turns, and
    `parent_conv_id` is the parent's lowest member ID. `n_convs` and `n_children` count members and
    children. `n_leaves` and `saved_tokens` are subtree totals: the number of leaf nodes and the
    number of words saved by storing each node only once.
    """
    endings: DataFrame
    """The terminal `node` and its `depth` for each `conv_id`."""

    def redundant(self) -> DataFrame:
        """Return the `conv_id` of each redundant conversation.

        A conversation is redundant if it is a strict prefix of another or duplicates one with a
        lower ID. Dropping these conversations preserves every turn sequence in the trie.
        """
        leaves = self.nodes.filter("n_children = 0")
        return self.endings.join(leaves, "conv_id", "left_anti").select("conv_id")


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    crowd: int = HOT_NODE_THRESHOLD,
    band_turns: int = TURNS_PER_BAND,
) -> PrefixTrie:
    """Build a prefix trie from the `conv_id`, `turn`, `role` and `text` columns of `turns`.

    Turns are ordered by `turn`, nulls first, with ties broken by content digest. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and text is never truncated.
    Rows with a null `conv_id` and any extra columns are ignored. `conv_ids` may include
    conversations with no turns, which end at the root. If there are no conversations, the trie has
    no nodes, not even a root.

    `crowd` is the hot node threshold and `band_turns` is the number of turns per depth band. At
    most `crowd * band_turns` steps must be colocated in a shard. Neither value affects the result.
    """
    if crowd < 1 or band_turns < 1:
        raise ValueError("crowd and band_turns must be positive")
    steps, endings = prefixes(turns, conv_ids)
    has_deep_bands = not endings.filter(col("depth") >= band_turns).isEmpty()
    hot_nodes = _find_hot_nodes(steps, endings, crowd)
    shard_nodes = _count_nodes_by_shard(steps, hot_nodes, band_turns, has_deep_bands)
    release_materialized(steps, hot_nodes)

    merged_hot_nodes = (
        shard_nodes.filter("is_crowded")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*sum_aggs(*COUNT_COLUMNS))
    )
    nodes = (
        shard_nodes.filter("NOT is_crowded")
        .drop("is_crowded")
        .unionByName(merged_hot_nodes)
    )
    if has_deep_bands:
        nodes = _resolve_cross_band_parents(nodes, band_turns)
    node_id = _name(DIGEST_COLUMNS).alias("node")
    parent_id = when(col("depth") > 0, _name(PARENT_DIGEST_COLUMNS))
    attribute_columns = "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "words"
    return PrefixTrie(
        nodes.select(node_id, parent_id.alias("parent"), *attribute_columns),
        endings.select("conv_id", node_id, "depth"),
    )


def _find_hot_nodes(steps: DataFrame, endings: DataFrame, crowd: int) -> DataFrame:
    """Return the digests of nodes with more than `crowd` members.

    `owner` is the lowest member ID, and `all_end` is true if every member ends at the node.
    """
    memberships = steps.select(*DIGEST_COLUMNS, "conv_id")
    combined = memberships.unionByName(
        endings.select(*DIGEST_COLUMNS), allowMissingColumns=True
    )
    member_count = count("conv_id")
    node_stats = combined.groupBy(*DIGEST_COLUMNS).agg(
        member_count.alias("members"),
        F.min("conv_id").alias("owner"),
        (count("*") == 2 * member_count).alias("all_end"),
    )
    return materialize(node_stats.filter(col("members") > crowd).drop("members"))


@only_result
def _count_nodes_by_shard(
    steps: DataFrame, crowded: DataFrame, band_turns: int, has_deep_bands: bool
) -> DataFrame:
    sharded = _assign_shards(steps, crowded, band_turns)
    if has_deep_bands:
        sharded = _with_deeper_band_counts(sharded, band_turns)
    return _node_tables(sharded, band_turns)


def _assign_shards(steps: DataFrame, crowded: DataFrame, band_turns: int) -> DataFrame:
    """Prepare steps for `build_node_table`, adding a `subtree` key that must stay in one shard."""
    band = integer_divide(col("depth"), band_turns)
    is_hot = col("owner").isNotNull()
    band_window = Window.partitionBy("conv_id", band).orderBy("depth")
    full_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtree_key = first(when(~is_hot, col("high")), ignorenulls=True).over(full_window)
    return lookup_join(steps, crowded, DIGEST_COLUMNS).select(
        coalesce(subtree_key, xxhash64("conv_id", band)).alias("subtree"),
        *DIGEST_COLUMNS,
        *PARENT_DIGEST_COLUMNS,
        "depth",
        "words",
        col("conv_id").alias("member"),
        coalesce("owner", "conv_id").alias("conv_id"),
        is_hot.alias("is_crowded"),
        (~is_hot | (col("owner") == col("conv_id"))).alias("is_owner"),
        coalesce("all_end", lit(True)).alias("may_be_leaf"),
        *(lit(0).cast("bigint").alias(name) for name in DESCENDANT_COUNT_COLUMNS),
    )


def _node_tables(sharded: DataFrame, band_turns: int) -> DataFrame:
    def build_shard_tables(batches: Batches) -> Batches:
        for shard in rebatch_by_key(batches, "subtree", _STEPS_PER_SHARD):
            yield build_node_table(shard, band_turns)

    partitioned = sharded.repartition("subtree").sortWithinPartitions("subtree")
    return map_batches(partitioned, build_shard_tables, SCHEMA)


def _with_deeper_band_counts(sharded: DataFrame, band_turns: int) -> DataFrame:
    """Add descendant counts from deeper bands to the last step of each band.

    The counts at a band's root are keyed by its lowest member ID. That conversation's earlier steps
    are exactly the root's ancestors, so one running total per conversation covers all bands.
    """
    depth = col("depth")
    one_child = lit(1).cast("bigint").alias("n_children")
    is_band_root = depth % band_turns == 0
    parent_depth = (depth - 1).alias("depth")
    deep_steps = materialize(sharded.filter(depth >= band_turns))
    continuations = deep_steps.filter(is_band_root).select(
        "member", parent_depth, one_child
    )
    band_roots = _node_tables(
        _join_descendant_counts(deep_steps, continuations), band_turns
    ).filter(is_band_root)
    root_counts = band_roots.select(
        col("conv_id").alias("member"),
        parent_depth,
        one_child,
        *DESCENDANT_COUNT_COLUMNS[1:],
    )
    partial_counts = root_counts.unionByName(
        continuations.drop("n_children"), allowMissingColumns=True
    )
    # A hot band root appears in multiple shards but must count as a single child.
    child_count = coalesce(F.max("n_children"), lit(0)).alias("n_children")
    band_counts = partial_counts.groupBy("member", "depth").agg(
        child_count, *sum_aggs(*DESCENDANT_COUNT_COLUMNS[1:])
    )
    band_counts = materialize(band_counts.withColumn("height", -depth))
    running_totals = SkewAwareWindow(band_counts, ["member"], ["height"]).with_running(
        band_counts, {"n_leaves": SUM, "saved_tokens": SUM}
    )
    return _join_descendant_counts(sharded, materialize(running_totals.drop("height")))


def _join_descendant_counts(
    sharded: DataFrame, descendant_counts: DataFrame
) -> DataFrame:
    count_columns = [
        name for name in DESCENDANT_COUNT_COLUMNS if name in descendant_counts.columns
    ]
    return lookup_join(
        sharded.drop(*count_columns), descendant_counts, ["member", "depth"]
    ).fillna(0, count_columns)


def _resolve_cross_band_parents(nodes: DataFrame, band_turns: int) -> DataFrame:
    band_offset = col("depth") % band_turns
    is_band_root = (band_offset == 0) & (col("depth") > 0)
    band_end_nodes = nodes.filter(band_offset == band_turns - 1).select(
        *DIGEST_COLUMNS, "conv_id"
    )
    parents = band_end_nodes.toDF(*PARENT_DIGEST_COLUMNS, "parent_conv_id")
    band_roots = lookup_join(
        nodes.filter(is_band_root).drop("parent_conv_id"),
        parents,
        PARENT_DIGEST_COLUMNS,
    )
    return nodes.filter(~is_band_root).unionByName(band_roots)


def _name(digest_columns: list[str]) -> Column:
    return lower(concat(*(lpad(F.hex(column), 16, "0") for column in digest_columns)))
