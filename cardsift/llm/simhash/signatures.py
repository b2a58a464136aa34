"""Generate candidate buckets of fingerprints that may be within a small Hamming distance.

When split into `k // 2 + 1` segments, two fingerprints that differ in at most k bits have a segment
that differs in at most one bit. They therefore share a variant of that segment with one wildcard
bit. For k = 3 such a variant fixes 31 bits, versus 16 with four exact-match segments, which makes
random collisions about two thousand times rarer.

Variants are generated from distinct segment values. At most two values share a variant, so the
equi-join has no skewed keys. The fingerprints of matching values form a bucket. A bucket that is too
large for one task is split recursively on the remaining bits.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from cardsift.llm.simhash.verification import verify_buckets
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize, release_materialized

MAX_BUCKET_ROWS = 2**13

_ALL_BITS_MASK = 2**64 - 1

# Bitmasks: the current `segment`, all bits `fixed` so far, their `value`, and the remaining
# (`uncut`) bits.
_SEGMENT_KEY_COLUMNS = ["segment", "fixed", "uncut", "value"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return id edges (`a`, `b`) with the same connected components as the full near-duplicate graph.

    `fingerprints` must be materialized and have one `doc_id` per distinct `fingerprint`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")
    n_segments = max_distance // 2 + 1
    needs_split = (col("size") > bucket_rows) & (bit_count("uncut") >= n_segments)
    members = fingerprints.select(
        "doc_id",
        "fingerprint",
        _bitmask_literal(0).alias("fixed"),
        _bitmask_literal(_ALL_BITS_MASK).alias("uncut"),
    )
    edge_dfs, pending_masks = [], [_ALL_BITS_MASK]
    while pending_masks:
        segments = _explode_segments(
            members, {bits: _split_bitmask(bits, n_segments) for bits in pending_masks}
        )
        buckets = _buckets(segments)
        bucketed = lookup_join(segments, buckets, _SEGMENT_KEY_COLUMNS, "inner")
        edge_dfs.append(
            materialize(
                verify_buckets(
                    _assign_bucket_sides(bucketed.filter(~needs_split)), max_distance
                )
            )
        )
        # Safe to collect: the segment count allows only a few distinct masks.
        mask_rows = buckets.filter(needs_split).select("uncut").distinct().collect()
        pending_masks, previous_members = [
            bits & _ALL_BITS_MASK for (bits,) in mask_rows
        ], members
        if pending_masks:
            fixed = col("fixed").bitwiseXOR(col("wildcard")).alias("fixed")
            oversized = bucketed.filter(needs_split).select(
                "doc_id", "fingerprint", fixed, "uncut"
            )
            members = materialize(oversized)
        release_materialized(previous_members, buckets)
    return reduce(lambda acc, df: acc.union(df), edge_dfs)


def _split_bitmask(bits: int, count: int) -> list[int]:
    """Distribute the set bits of a mask round-robin across `count` masks."""
    single_bit_masks = [1 << position for position in range(64) if bits >> position & 1]
    return [sum(single_bit_masks[offset::count]) for offset in range(count)]


def _explode_segments(
    members: DataFrame, cuts: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Explode each member into one row per segment of its remaining bits."""
    segment_lists = (
        array(*map(_bitmask_literal, segments)) for segments in cuts.values()
    )
    segments_by_mask = map_from_arrays(
        array(*map(_bitmask_literal, cuts)), array(*segment_lists)
    )
    fixed = col("fixed").bitwiseOR(col("segment"))
    return members.withColumn(
        "segment", explode(segments_by_mask[col("uncut")])
    ).withColumns(
        {
            "fixed": fixed,
            "uncut": col("uncut").bitwiseXOR(col("segment")),
            "value": col("fingerprint").bitwiseAND(fixed),
        }
    )


def _buckets(segments: DataFrame) -> DataFrame:
    """Return one row per segment value and bucket, with the bucket's `wildcard` and `size`.

    A variant is represented with its wildcard bit cleared. Variants whose wildcard falls on a 0 bit
    therefore equal the value itself and need only one row. Fingerprints with equal values share
    every variant, so they are compared only once, under wildcard 0.
    """
    value = col("value")
    wildcard = col("wildcard")
    value_counts = materialize(
        segments.groupBy(*_SEGMENT_KEY_COLUMNS).agg(F.count("*").alias("size"))
    )
    variants = (
        value_counts.withColumn(
            "wildcard", explode(array(*(_bitmask_literal(1 << i) for i in range(64))))
        )
        .filter(wildcard.bitwiseAND(col("segment")).bitwiseAND(value) != 0)
        .withColumn("value", value.bitwiseXOR(wildcard))
        .withColumnRenamed("size", "other_size")
    )
    one_bit_matches = (
        variants.join(value_counts, _SEGMENT_KEY_COLUMNS)
        .withColumn("value", explode(array(value, value.bitwiseOR(wildcard))))
        .withColumn("size", col("size") + col("other_size"))
        .drop("other_size")
    )
    exact_matches = value_counts.filter("size > 1").withColumn(
        "wildcard", _bitmask_literal(0)
    )
    buckets = materialize(exact_matches.unionByName(one_bit_matches))
    release_materialized(value_counts)
    return buckets


def _assign_bucket_sides(bucketed: DataFrame) -> DataFrame:
    value = col("value")
    wildcard = col("wildcard")
    bucket = xxhash64("fixed", wildcard, value.bitwiseOR(wildcard))
    side = when(wildcard == 0, 0).when(value.bitwiseAND(wildcard) == 0, -1).otherwise(1)
    return bucketed.select(
        bucket.alias("bucket"), side.alias("side"), "fingerprint", "doc_id"
    )


def _bitmask_literal(bits: int) -> Column:
    return lit(bits - 2**64 if bits >= 2**63 else bits).cast("bigint")
