"""Cluster documents into connected components by the Hamming distance of their fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cardsift.llm.simhash.fingerprints import SEED, fingerprint_documents
from cardsift.llm.simhash.signatures import MAX_BUCKET_ROWS, find_near_duplicate_edges
from cardsift.llm.survivors import keep_component_representatives
from cardsift.operators.graph import find_connected_components
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize, only_result


def simhash_components(
    docs: DataFrame, width: int = 5, max_distance: int = 3, seed: int = SEED
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the component's smallest id) for each row.

    Text is never truncated, as in `fingerprint_documents`. Null text and text without words get
    fingerprint 0, which is matched like any other. Ids are handled as in `link_fingerprints`. Other
    columns are ignored, and empty input gives an empty result.
    """
    return link_fingerprints(fingerprint_documents(docs, width, seed), max_distance)


@only_result
def link_fingerprints(
    prints: DataFrame, max_distance: int = 3, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and 64-bit `fingerprint`, with no false negatives.

    Two rows are linked if their Hamming distance is at most `max_distance`. Fingerprints are
    deduplicated before the search. Rows that share an id form one node with all of their edges.
    A null id gives a null component, and a null fingerprint matches nothing. `bucket_rows` limits
    the work per task and does not affect the result.
    """
    prints = materialize(prints.select("doc_id", "fingerprint"))
    non_null = prints.dropna()
    distinct_fingerprints = materialize(
        non_null.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicated = distinct_fingerprints.filter("copies > 1").select(
        "fingerprint", col("doc_id").alias("original")
    )
    exact_edges = lookup_join(non_null, duplicated, ["fingerprint"], "inner").select(
        "original", "doc_id"
    )
    roots = find_connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, bucket_rows
        ).union(exact_edges)
    )
    with_roots = lookup_join(
        prints, roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    return with_roots.select(
        *prints.columns, coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash component, preserving all columns.

    Rows that share that id are deduplicated to one. All rows with a null id are kept.
    """
    return keep_component_representatives(
        docs, simhash_components(docs, width, max_distance)
    )
