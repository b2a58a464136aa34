"""Compute a 128-bit digest for every conversation prefix, stored in columns `high` and `low`.

A digest is the XOR of one SHA-256 hash per turn, computed over its depth, role and text. Unlike a
hash chain, this is a running aggregate, so even one huge conversation can be split across many
tasks. Text is hashed map-side and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    octet_length,
    sha2,
    substring,
)

from cardsift.llm.expressions import text_or_empty, word_count
from cardsift.operators.timeline import SUM, SkewAwareWindow, MergeableAggregate
from cardsift.sources.workspace import materialize, release_materialized

DIGEST_COLUMNS = ["high", "low"]
PARENT_DIGEST_COLUMNS = ["parent_high", "parent_low"]

_XOR = MergeableAggregate(
    bit_xor, lambda left, right: coalesce(left.bitwiseXOR(right), left, right)
)


def prefixes(
    turns: DataFrame, conv_ids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized `steps` and `endings` DataFrames.

    `steps` has one row per prefix of each conversation, including the root, and `endings` has one
    row per complete conversation. Both have `conv_id`, `depth` and the digest. A step also has its
    parent's digest and `words`, the word count of its last turn.
    """
    hashed_turns = _hash_turns(turns)
    all_convs = hashed_turns
    if conv_ids is not None:
        all_convs = hashed_turns.unionByName(
            conv_ids.select(_conv_id()).dropna(), allowMissingColumns=True
        )
    digest_aggs = (bit_xor(name).alias(name) for name in DIGEST_COLUMNS)
    endings = materialize(
        all_convs.groupBy("conv_id")
        .agg(count("depth").alias("depth"), *digest_aggs)
        .fillna(0)
    )
    with_parents = SkewAwareWindow(hashed_turns, ["conv_id"], ["depth"]).with_earlier(
        hashed_turns.withColumns(
            dict(zip(PARENT_DIGEST_COLUMNS, map(col, DIGEST_COLUMNS)))
        ),
        dict.fromkeys(PARENT_DIGEST_COLUMNS, _XOR),
    )
    digest_exprs = {
        name: col(name).bitwiseXOR(col(parent))
        for name, parent in zip(DIGEST_COLUMNS, PARENT_DIGEST_COLUMNS)
    }
    with_roots = with_parents.unionByName(
        endings.select("conv_id"), allowMissingColumns=True
    )
    steps = materialize(with_roots.fillna(0).withColumns(digest_exprs))
    release_materialized(hashed_turns)
    return steps, endings


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's 1-based `depth`, word count and contribution to the prefix digest."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    content_hash = sha2(concat_ws(":", octet_length(role), role, text), 256).alias(
        "content"
    )
    projected = materialize(
        turns.select(
            _conv_id(), "turn", content_hash, word_count(text).alias("words")
        ).dropna(subset=["conv_id"])
    )
    numbered = SkewAwareWindow(
        projected, ["conv_id"], ["turn", "content"]
    ).with_earlier(projected.withColumn("before", lit(1)), {"before": SUM})
    depth = coalesce("before", lit(0)) + 1
    turn_hash = sha2(concat_ws(":", depth, "content"), 256)
    digest_exprs = (
        conv(substring(turn_hash, start, 16), 16, -10).cast("bigint").alias(name)
        for name, start in zip(DIGEST_COLUMNS, (1, 17))
    )
    hashed_turns = materialize(
        numbered.select("conv_id", depth.alias("depth"), "words", *digest_exprs)
    )
    release_materialized(projected)
    return hashed_turns


def _conv_id() -> Column:
    return col("conv_id").cast("bigint").alias("conv_id")
