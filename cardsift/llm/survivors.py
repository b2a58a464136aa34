"""Keep one representative document per near-duplicate cluster, for any clustering method."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, to_json

from cardsift.sources.workspace import materialize

# Maximum number of ids to broadcast when filtering the corpus; larger sets use a shuffle join.
BROADCAST_IDS = 2_000_000


def keep_component_representatives(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the unmodified rows of `docs` whose `doc_id` equals its `component_id` in `components`.

    Rows that share such an id are deduplicated deterministically. All rows with a null id are kept.
    """
    is_representative = (col("doc_id") == col("component_id")).alias("stays")
    id_counts = (
        components.dropna(subset=["doc_id"])
        .groupBy("doc_id", is_representative)
        .count()
    )
    flagged_ids = materialize(id_counts.filter("NOT stays OR count > 1").drop("count"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_docs = rows.join(
        broadcast_if_small(flagged_ids), "doc_id", "left_anti"
    ).select("row.*")
    if (duplicate_ids := flagged_ids.filter("stays")).isEmpty():
        return unique_docs
    # Break ties on the row's JSON because some column types, such as maps, are not orderable.
    first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
    duplicates_by_id = rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    return unique_docs.union(duplicates_by_id.agg(first_row).select("row.*"))


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
