"""Mix sources to target weights by Sainte-Laguë apportionment of blocks of words.

1. Each source gets a target word count proportional to its weight, capped at `max_passes` passes
   over its text.
2. Blocks are allocated to sources by highest quotient `target / (2 * blocks allocated + 1)`, one
   shard at a time. This gives each shard integer quotas close to the overall mix. A source
   receives blocks until its target is met, and its last block is truncated to fit the target.
3. Each source's documents are concatenated in a seeded order, repeated for each pass, and split
   into blocks. Each shard takes the next blocks up to its quota, at their allocated positions.

Only built-in Spark functions are used, and neither the sources nor one source's documents have to
fit into one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsift.llm.expressions import text_or_empty, integer_divide, word_count
from cardsift.operators.joins import broadcast_if_small, lookup_join
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.sources.workspace import materialize, only_result

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name (0 if unlisted), or a sequence cycled over the sources in name order."""

# Broadcast the document selection up to this size. Above it, the join shuffles the document text.
MAX_BROADCAST_BYTES = 32 * 2**20

POSITION_COLUMNS = ("shard", "position")

_MAX_SEQUENCE_LENGTH = 2**16


def sainte_lague(won: Column) -> Column:
    """Return the divisor for a source with `won` blocks so far. It is unbiased by source size."""
    return 2 * won + 1


@dataclass(frozen=True)
class Mix:
    """A mixing plan. Sizes are in words, and `position` is the index of a block in the mix."""

    block_size: int
    """Words per block. The last block of each source may be shorter."""
    sources: DataFrame
    """One row per `source`, with `source_no`, `source_size`, `weight` and `target`."""
    allotments: DataFrame
    """Per `shard` and `source_no`: allocated `positions`, and blocks `drawn` by earlier shards."""
    documents: DataFrame
    """One row per document: `doc_id`, `size`, `start` offset in its source, and source columns."""
    max_passes: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` allocated to each `source` in each `shard`."""
        source_names = self.sources.select("source_no", "source")
        block_count = F.size("positions").cast("bigint").alias("blocks")
        return lookup_join(self.allotments, source_names, ["source_no"]).select(
            "shard", "source", block_count
        )

    def first_shards(self, count: int) -> "Mix":
        """Keep the first `count` shards for a shorter run. Sources stay as balanced as blocks allow."""
        return replace(self, allotments=self.allotments.filter(col("shard") < count))

    def blocks(self) -> DataFrame:
        """Return the allocated blocks: `source_no`, `block` index in it, `shard` and `position`."""
        exploded = self.allotments.select(
            "*", posexplode("positions").alias("nth", "position")
        )
        block = (col("drawn") + col("nth")).alias("block")
        return exploded.select("source_no", block, *POSITION_COLUMNS)

    def spans(self) -> DataFrame:
        """Return the document spans in each block, as `n_words` words starting at `first_word`."""
        begin = col("begin")
        end = least(begin + col("size"), _target_word_count())
        doc_blocks = _explode_range(
            self._passes(),
            "block",
            integer_divide(begin, self.block_size),
            integer_divide(end - 1, self.block_size),
        )
        span_start = greatest(begin, col("block") * self.block_size)
        span_end = least(end, (col("block") + 1) * self.block_size)
        return doc_blocks.join(self.blocks(), ["source_no", "block"]).select(
            "shard",
            "position",
            "source_no",
            "source",
            "doc_id",
            "pass_no",
            (span_start - begin).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )

    def taken(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`.

        `shard` and `position` locate its first occurrence, and are null if it is not in the mix.
        """
        doc_key = struct("source_no", "doc_id").alias("document")
        is_first_span = (col("pass_no") == 0) & (col("first_word") == 0)
        first_positions = (
            F.min(when(is_first_span, col(name))).alias(name)
            for name in POSITION_COLUMNS
        )
        word_counts = (
            self.spans()
            .groupBy(doc_key)
            .agg(F.sum("n_words").alias("taken"), *first_positions)
        )
        joined = self.documents.select("*", doc_key).join(
            word_counts, "document", "left"
        )
        words_taken = coalesce("taken", lit(0)).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "source",
            *POSITION_COLUMNS,
        )

    def copies(self) -> DataFrame:
        """Return one row per whole document copy: `doc_id`, `source` and its starting position.

        The document truncated by a source's last block is included if at least half of it is
        selected, or if it is the only document that the source contributes.
        """
        begin, size = col("begin"), col("size")
        is_included = (2 * (_target_word_count() - begin) >= size) | (begin == 0)
        first_block = integer_divide(begin, self.block_size)
        included_docs = (
            self._passes().filter(is_included).withColumn("block", first_block)
        )
        positioned_docs = included_docs.join(self.blocks(), ["source_no", "block"])
        return positioned_docs.select("doc_id", "source", *POSITION_COLUMNS)

    def _passes(self) -> DataFrame:
        """Return one row per document and `pass_no` within the target, with its `begin` offset."""
        pass_no = explode(sequence(lit(0), lit(self.max_passes - 1)))
        begin = col("pass_no") * col("source_size") + col("start")
        doc_passes = self.documents.withColumn("pass_no", pass_no).withColumn(
            "begin", begin
        )
        return doc_passes.filter(
            (col("size") > 0) & (col("begin") < _target_word_count())
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    blocks_per_source: int = 1024,
    blocks_per_shard: int = 256,
    seed: int = 0,
    max_block_size: int = 2048,
    divisor: Callable[[Column], Column] = sainte_lague,
) -> Mix:
    """Plan a mix of `share` times the words in `docs`, which has `doc_id`, `text` and `source`.

    Each source contributes its target rounded to the nearest word, and at least one word if the
    target is positive. The block size scales with the corpus up to `max_block_size`, so that an
    average source gets at least `blocks_per_source` blocks. Null text counts as zero words, and a
    null source is treated as its own source and sorts last. Rows with the same source and id,
    including a null id, form one document. Quotient ties go to the earlier source. Text of any
    length is counted in full and may span many blocks. Other columns are ignored, and empty input
    produces no blocks.
    """
    doc_size = F.sum(word_count(text_or_empty("text"))).alias("size")
    sizes = materialize(docs.groupBy("doc_id", "source").agg(doc_size))
    sources = _assign_source_weights(sizes, weights)
    n_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    sources = _add_source_targets(sources, share * (total_words or 0), max_passes)
    target_words = sources.agg(F.sum("target")).first()[0] or 0.0
    block_size = round(target_words) // (blocks_per_source * max(n_sources, 1))
    block_size = max(1, min(block_size, max_block_size))
    max_blocks = round(target_words / block_size) + n_sources
    allotments = _apportion_blocks(
        sources, block_size, max_blocks, blocks_per_shard, divisor
    )
    documents = _assign_document_offsets(sizes, sources, seed)
    return Mix(block_size, sources, allotments, documents, max_passes)


def mix_documents(
    docs: DataFrame, weights: Weights, with_places: bool = False, **options: Any
) -> DataFrame:
    """Return complete rows of `docs`, repeated and ordered according to a mixing plan.

    Every contiguous range of the result, and so every output file, follows the target weights.
    `options` are passed to `plan_mix`, and `with_places` sets the `shard` and `position` columns.
    Documents without words are dropped, duplicate rows are kept or dropped together, and empty
    input produces no rows.
    """
    doc_key = struct("doc_id", "source").alias("document")
    selected_docs = materialize(
        plan_mix(docs, weights, **options).copies().select(doc_key, *POSITION_COLUMNS)
    )
    keyed_rows = docs.select(doc_key, struct("*").alias("row"))
    joined = keyed_rows.join(
        broadcast_if_small(selected_docs, MAX_BROADCAST_BYTES), "document"
    )
    ordered = joined.orderBy("position", "document")
    row = col("row")
    if with_places:
        row = row.withField("shard", col("shard")).withField(
            "position", col("position")
        )
    return ordered.select(row.alias("row")).select("row.*")


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    indexed_sources = with_exclusive_prefix_sum(
        source_sizes, [asc_nulls_last("source")], lit(1), "source_no"
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0))
    else:
        weight = lit([float(w) for w in weights])[
            (col("source_no") % len(weights)).cast("int")
        ]
    return materialize(indexed_sources.withColumn("weight", weight.cast("double")))


def _add_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Add each source's `target` by water-filling: uncapped sources share the remaining budget."""
    cap = (col("source_size") * max_passes).cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_words_per_weight := (budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight


def _target_word_count() -> Column:
    """Round `target` to a whole number of words, with a minimum of one if it is positive."""
    target = col("target")
    return greatest(F.round(target).cast("bigint"), (target > 0).cast("bigint"))


@only_result
def _apportion_blocks(
    sources: DataFrame,
    block_size: int,
    most_blocks: int,
    blocks_per_shard: int,
    divisor: Callable[[Column], Column],
) -> DataFrame:
    """Rank all required blocks by quotient, and collect their positions per shard and source."""
    first_block = lit(0).cast("bigint")
    last_block = integer_divide(_target_word_count() - 1, block_size)
    n_partitions = most_blocks // _MAX_SEQUENCE_LENGTH + 1
    source_blocks = _explode_range(
        sources.filter(_target_word_count() > 0),
        "won",
        first_block,
        last_block,
        n_partitions,
    )
    quotient = (col("target") / divisor(col("won"))).alias("quotient")
    sort_keys = [desc("quotient"), "source_no"]
    ranked = with_exclusive_prefix_sum(
        source_blocks.select("source_no", "won", quotient), sort_keys, lit(1), "rank"
    )
    shard = integer_divide(col("rank"), blocks_per_shard).alias("shard")
    return ranked.groupBy(shard, "source_no").agg(
        sort_array(collect_list("rank")).alias("positions"), F.min("won").alias("drawn")
    )


@only_result
def _assign_document_offsets(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    # Wrap the join key in a struct so that null sources also match.
    join_key = struct("source")
    source_offsets = with_exclusive_prefix_sum(
        sources, ["source_no"], col("source_size"), "source_start"
    )
    source_offsets = materialize(
        source_offsets.withColumn("name", join_key).drop("source")
    )
    joined = lookup_join(
        sizes.withColumn("name", join_key), source_offsets, ["name"], "inner"
    ).drop("name")
    hashed = joined.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    doc_offsets = with_exclusive_prefix_sum(
        hashed, ["source_no", "draw", "doc_id"], col("size"), "start"
    )
    start = (col("start") - col("source_start")).alias("start")
    return doc_offsets.select(
        "doc_id", "size", start, "source", "source_no", "source_size", "target"
    )


def _explode_range(
    df: DataFrame, col_name: str, first: Column, last: Column, n_partitions: int = 1
) -> DataFrame:
    """Emit one row per integer from `first` to `last` inclusive, in two steps to bound array size.

    Set `n_partitions` above 1 to parallelise the second step when a few rows have very large ranges.
    """
    chunks = df.withColumn(
        col_name, explode(sequence(first, last, lit(_MAX_SEQUENCE_LENGTH)))
    )
    if n_partitions > 1:
        chunks = chunks.repartition(n_partitions)
    chunk_end = least(last, col(col_name) + _MAX_SEQUENCE_LENGTH - 1)
    return chunks.withColumn(col_name, explode(sequence(col(col_name), chunk_end)))
