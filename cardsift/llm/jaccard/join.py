"""Cluster documents by the Jaccard similarity of their shingle sets, with no false negatives.

Unrelated texts all have a pairwise Jaccard distance close to 1, so random pivots would put every
document on every partition boundary. Instead, prefix filtering on rare shingles selects which
documents can be pivots for each other, with prefixes long enough to cover every possible match.
The prefixes only generate candidates and never decide a match. Each candidate region, however
small, is recursively partitioned by exact distance to its pivots into Voronoi cells with
triangle-inequality windows: across tasks while it is large (`regions`), and within a single task
once it fits (`pivots`).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    octet_length,
    posexplode,
)
from xxhash import xxh3_128_digest

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.expressions import integer_divide
from cardsift.llm.jaccard.regions import MAX_REGION_BYTES, join_regions
from cardsift.llm.jaccard.shingles import fit_frequency_order, shingle
from cardsift.llm.survivors import broadcast_if_small, keep_component_representatives
from cardsift.llm.workers import Batches, map_batches, slice_batches
from cardsift.operators.graph import find_connected_components
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize, only_result, release_materialized

# Extend each prefix by this percentage of the set, beyond the shingles a match may lack. Matching
# documents share that many prefix shingles, while documents with only a passage in common do not.
EXTRA_PREFIX_PERCENT = 5


@only_result
def similarity_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    region_bytes: int = MAX_REGION_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component. A shingle set holds
    the distinct ASCII-lowercased sequences of `width` words; a shorter text is a single shingle.
    Two documents match if `100 * intersection >= percent * union`. Shingles are compared by 64-bit
    hash. Texts that are null or have no words match nothing. Rows that share an id are treated as
    one document with the matches of all its texts, and a null id gives a null component. Other
    columns are ignored, texts are never truncated, and empty input returns no rows.
    `region_bytes` bounds memory per task and does not affect the result.
    """
    texts_df = _select_texts(docs)
    profiles_df = _build_shingle_profiles(texts_df, width, percent)
    representatives_df = _deduplicate_profiles(profiles_df)
    members_df = _assign_initial_regions(representatives_df, percent)
    near_edges_df = join_regions(
        _add_shingle_sets(members_df, texts_df, width), percent, region_bytes
    )
    exact_edges_df = _map_docs_to_representatives(
        profiles_df, representatives_df.filter("copies > 1")
    )
    roots_df = find_connected_components(
        near_edges_df.union(exact_edges_df)
    ).withColumnRenamed("node", "doc_id")
    component_id = coalesce("root", "doc_id").alias("component_id")
    return profiles_df.join(roots_df, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    region_bytes: int = MAX_REGION_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs `a < b` of distinct sets, and a `doc_id` to `original` mapping.

    Matching, shingling and edge cases are as in `similarity_components`. Each set is represented
    by the smallest id that has it (`original`), so exact duplicates add no pairs. A cluster of n
    near-duplicates still yields about n * n / 2 pairs; use `similarity_components` if you only
    need the clusters.
    """
    texts_df = _select_texts(docs)
    profiles_df = _build_shingle_profiles(texts_df, width, percent)
    representatives_df = _deduplicate_profiles(profiles_df)
    members_df = _add_shingle_sets(
        _assign_initial_regions(representatives_df, percent), texts_df, width
    )
    edges_df = join_regions(members_df, percent, region_bytes, every_pair=True).filter(
        "a != b"
    )
    pairs_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return pairs_df.distinct(), _map_docs_to_representatives(
        profiles_df, representatives_df
    )


def link_counts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Count the other documents that each distinct `doc_id` matches directly, as `n_links`.

    Exact duplicates are counted without generating pairs, but near-duplicates cost as much as in
    `similar_pairs`. Texts that are null or have no words match nothing, and rows with a null id
    are dropped. Duplicate rows count once; if an id has several texts, the first in sort order
    is used.
    """
    texts_df = _select_texts(docs).dropna(subset=["doc_id"])
    duplicate_ids_df = materialize(
        texts_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    hinted_ids_df = broadcast_if_small(duplicate_ids_df)
    first_texts_df = (
        texts_df.join(hinted_ids_df, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    deduplicated_df = texts_df.join(hinted_ids_df, "doc_id", "left_anti").union(
        first_texts_df
    )
    pairs_df, membership_df = similar_pairs(deduplicated_df, width, percent)
    membership_df = materialize(membership_df)
    copy_counts_df = materialize(
        membership_df.groupBy("original").agg(count("*").alias("copies"))
    )
    both_directions = array(array("a", "b"), array("b", "a"))
    directed_edges_df = pairs_df.select(explode(both_directions).alias("ends"))
    neighbours_df = directed_edges_df.select(
        col("ends")[0].alias("own"), col("ends")[1].alias("original")
    )
    near_counts_df = lookup_join(
        materialize(neighbours_df), copy_counts_df, ["original"]
    ).select("own", "copies")
    counts_df = near_counts_df.union(
        copy_counts_df.select("original", col("copies") - 1)
    )
    totals_df = counts_df.groupBy(col("own").alias("original")).agg(
        F.sum("copies").alias("n_links")
    )
    doc_counts_df = lookup_join(
        membership_df, materialize(totals_df), ["original"]
    ).drop("original")
    return (
        texts_df.select("doc_id")
        .distinct()
        .join(doc_counts_df, "doc_id", "left")
        .fillna(0, "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `similarity_components` cluster, unmodified.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    always kept.
    """
    return keep_component_representatives(
        docs, similarity_components(docs, width, percent)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")


def _build_shingle_profiles(texts_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each set's size, fingerprint and `rarest` prefix (more shingles than a match can lack)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    frequency_order = texts_df.sparkSession.sparkContext.broadcast(
        fit_frequency_order(texts_df, width)
    )

    def compute_profiles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingled = shingle(batch["text"], width)
            shingle_sets = list(shingled.sets())
            sizes = np.array(
                [len(shingle_set) for shingle_set in shingle_sets], np.int64
            )
            prefix_lengths = (
                sizes * (100 - percent) // 100 + 1 + sizes * EXTRA_PREFIX_PERCENT // 100
            )
            prefixes = [
                keys[:n]
                for keys, n in zip(
                    shingled.sets(frequency_order.value.keys(shingled)), prefix_lengths
                )
            ]
            offsets = lengths_to_offsets([len(keys) for keys in prefixes]).astype(
                np.int32
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(
                    map(xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "rarest": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, rarest array<bigint>"
    )
    return materialize(map_batches(texts_df, compute_profiles, schema))


def _deduplicate_profiles(profiles_df: DataFrame) -> DataFrame:
    """Keep one row per distinct shingle set, so that exact duplicates are compared only once."""
    valid_df = profiles_df.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    return materialize(
        valid_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("rarest").alias("rarest"),
        )
    )


def _map_docs_to_representatives(
    profiles_df: DataFrame, representatives_df: DataFrame
) -> DataFrame:
    lookup_df = representatives_df.select(
        "fingerprint", col("doc_id").alias("original")
    )
    membership_df = profiles_df.dropna(subset=["doc_id"]).join(lookup_df, "fingerprint")
    return membership_df.select("original", "doc_id")


def _find_shared_prefix_shingles(
    representatives_df: DataFrame, percent: int
) -> DataFrame:
    """Return prefix shingles shared with other documents, for documents with enough to match."""
    size = col("n_shingles")
    postings_df = representatives_df.select(
        "doc_id", size, posexplode("rarest").alias("place", "shingle")
    )
    counts_df = (
        representatives_df.select(explode("rarest").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    shared_shingles_df = materialize(
        counts_df.filter(col("count") > 1).select("shingle")
    )
    shared_postings_df = materialize(
        postings_df.join(shared_shingles_df, "shingle", "left_semi")
    )
    min_match_size = integer_divide(size * percent, 100)
    has_min_overlap = col("count") > integer_divide(
        min_match_size * EXTRA_PREFIX_PERCENT, 100
    )
    candidate_ids_df = (
        shared_postings_df.groupBy("doc_id", "n_shingles")
        .count()
        .filter(has_min_overlap)
        .select("doc_id")
    )
    probe_prefix_df = shared_postings_df.filter(
        col("place") <= integer_divide(size * (100 - percent), 100)
    )
    result_df = materialize(
        probe_prefix_df.join(candidate_ids_df, "doc_id", "left_semi")
    )
    release_materialized(shared_shingles_df, shared_postings_df)
    return result_df


def _assign_initial_regions(representatives_df: DataFrame, percent: int) -> DataFrame:
    """Return (`region`, `doc_id`) pairs such that matching documents share at least one region.

    The rarest shingle shared by two matching sets lies in the probe prefix of the larger set
    (within `rarest`) and in the shorter index prefix of the smaller one. A shingle's pivot is the
    smallest id that has it in its index prefix, and a region is identified by its pivot.
    Near-duplicates have the same pivot for most of their shingles, so a document is assigned to
    few regions regardless of its length.
    """
    size = col("n_shingles")
    doc_id = col("doc_id")
    postings_df = _find_shared_prefix_shingles(representatives_df, percent)
    index_prefix_df = postings_df.filter(
        col("place") <= integer_divide(size * (100 - percent), 100 + percent)
    )
    pivot_aggs = (
        F.min(doc_id).alias("region"),
        F.min(size).alias("least"),
        F.max(size).alias("most"),
    )
    pivots_df = materialize(index_prefix_df.groupBy("shingle").agg(*pivot_aggs))
    length_filter = (size >= col("least")) & (percent * size <= 100 * col("most"))
    candidates_df = postings_df.join(pivots_df, "shingle").filter(
        length_filter & (doc_id != col("region"))
    )
    with_pivot_df = candidates_df.select(
        "region", explode(array("region", "doc_id")).alias("doc_id")
    )
    members_df = materialize(with_pivot_df.distinct())
    release_materialized(postings_df, pivots_df)
    return members_df


def _add_shingle_sets(
    members_df: DataFrame, texts_df: DataFrame, width: int
) -> DataFrame:
    def compute_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            serialized_sets = [
                shingle_set.tobytes()
                for shingle_set in shingle(batch["text"], width).sets()
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(serialized_sets, pa.binary())
            )

    member_texts_df = texts_df.join(broadcast_if_small(members_df), "doc_id").select(
        "region", "doc_id", "text"
    )
    shingles_df = map_batches(
        member_texts_df,
        compute_shingle_sets,
        "region bigint, doc_id bigint, shingles binary",
    )
    return shingles_df.filter(octet_length("shingles") > 0)
