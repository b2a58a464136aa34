"""Distributed similarity join that splits regions around pivots until each fits in one task.

The input has the columns `region`, `doc_id` and `shingles` (a set of hashes packed as bytes).
"""

import logging
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from cardsift.llm.jaccard import pivots
from cardsift.llm.workers import Batches, map_batches, iter_rows, slice_batches
from cardsift.sources.workspace import materialize, release_materialized

log = logging.getLogger(__name__)

# Limit on what a task joins at a time: 8 MiB of shingles, or 1,024 short documents.
MAX_REGION_BYTES = 2**23
_MIN_DOCUMENT_BYTES = 2**13
_EDGES_PER_BATCH = 2**16

_MEMBER_COLUMNS = ("region", "doc_id", "shingles")


class _CounterAccumulatorParam(AccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter) -> Counter:
        value1.update(value2)
        return value1


def join_regions(
    members_df: DataFrame,
    percent: int,
    region_bytes: int = MAX_REGION_BYTES,
    every_pair: bool = False,
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of the within-region matches.

    With `every_pair`, return all matching pairs, possibly with duplicates. Cell counts per depth
    and the number of replicated documents are logged; retried tasks are double-counted there.
    """
    edge_dfs = []
    stats = members_df.sparkSession.sparkContext.accumulator(
        Counter(), _CounterAccumulatorParam()
    )
    pending_df = materialize(members_df.withColumn("bytes", _bytes()))
    while True:
        oversized_df = _find_oversized_regions(pending_df, region_bytes)
        within_limit_df = pending_df.join(oversized_df, "region", "left_anti")
        edge_dfs.append(
            _join_within_regions(within_limit_df, percent, every_pair, stats)
        )
        if oversized_df.isEmpty():
            release_materialized(pending_df, oversized_df)
            log.info("Joined by pivots: %s", dict(sorted(stats.value.items())))
            return reduce(lambda acc, df: acc.union(df), edge_dfs)
        stats.add(Counter({"levels divided between tasks": 1}))
        assigned_df = _assign_cells(pending_df.join(oversized_df, "region"), percent)
        release_materialized(pending_df)
        splittable_df = _find_splittable_regions(assigned_df)
        unsplit_df = assigned_df.join(splittable_df, "region", "left_anti")
        if every_pair:
            unsplit_df = unsplit_df.withColumn("core", lit(None))
        else:
            edge_dfs.append(materialize(_build_core_edges(unsplit_df)))
        edge_dfs.append(
            _join_within_regions(
                _tile_regions(unsplit_df, region_bytes), percent, every_pair, stats
            )
        )
        subregion_id = xxhash64("region", "cell").alias("region")
        cells_df = assigned_df.join(splittable_df, "region").withColumn(
            "cell", explode("cells")
        )
        pending_df = materialize(
            cells_df.select(subregion_id, "doc_id", "shingles", "bytes")
        )
        release_materialized(assigned_df, oversized_df, splittable_df)


def _bytes() -> Column:
    return greatest(octet_length("shingles"), lit(_MIN_DOCUMENT_BYTES))


def _chunk_count(chunk_bytes: int) -> Column:
    return least(ceil(F.sum("bytes") / chunk_bytes), count("*")).cast("int")


def _find_oversized_regions(members_df: DataFrame, region_bytes: int) -> DataFrame:
    sizes_df = members_df.groupBy("region").agg(
        _chunk_count(region_bytes).alias("chunks"), count("*").alias("documents")
    )
    return materialize(
        sizes_df.filter("chunks > 1 AND documents > 2").drop("documents")
    )


def _join_within_regions(
    members_df: DataFrame, percent: int, every_pair: bool, stats: Accumulator
) -> DataFrame:
    def iter_edges(batches: Batches) -> Iterator[list[int]]:
        for _, rows in groupby(
            iter_rows(slice_batches(batches, "shingles")), itemgetter(0)
        ):
            _, doc_ids, packed = zip(*rows)
            edges, region_stats = pivots.find_region_edges(
                _unpack_shingle_sets(packed), percent, every_pair
            )
            stats.add(region_stats)
            yield from np.array(doc_ids)[edges].tolist()

    def join_partition(batches: Batches) -> Batches:
        for edges in batched(iter_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(edges).T), names=["a", "b"])

    partitioned_df = (
        members_df.select(*_MEMBER_COLUMNS)
        .repartition("region")
        .sortWithinPartitions(*_MEMBER_COLUMNS[:2])
    )
    return materialize(
        map_batches(partitioned_df, join_partition, "a bigint, b bigint")
    )


def _assign_cells(members_df: DataFrame, percent: int) -> DataFrame:
    """Add each document's `cells`, and set `core` to the central pivot's ID if connected to it.

    The same few candidates are replicated to every chunk of a region, so all of its chunks select
    the same pivots.
    """

    def assign_partition(batches: Batches) -> Batches:
        for (region, _), rows in groupby(
            iter_rows(slice_batches(batches, "shingles")), itemgetter(0, 1)
        ):
            _, _, is_member, doc_ids, packed = zip(*rows)
            n_candidates = is_member.count(False)
            if n_candidates == len(doc_ids):
                continue
            distances, matches = pivots.compare(
                _unpack_shingle_sets(packed), np.arange(n_candidates), percent
            )
            selected = pivots.select_pivots(distances[:n_candidates], percent)
            cells = pivots.assign_voronoi_cells(
                distances[n_candidates:, selected], percent
            )
            in_core = matches[
                n_candidates:,
                pivots.find_reachable_nodes(matches[:n_candidates], selected[0]),
            ].any(axis=1)
            columns = {
                "region": np.full(len(cells), region),
                "doc_id": pa.array(doc_ids[n_candidates:], pa.int64()),
                "shingles": pa.array(packed[n_candidates:], pa.binary()),
                "cells": pa.array(map(np.flatnonzero, cells), pa.list_(pa.int64())),
                "core": pa.array(
                    np.full(len(cells), doc_ids[selected[0]]), mask=~in_core
                ),
            }
            yield pa.record_batch(columns)

    sample_window = Window.partitionBy("region").orderBy(_draw(), "doc_id", "shingles")
    ranked_df = members_df.withColumn("place", row_number().over(sample_window))
    candidates_df = ranked_df.filter(
        col("place") <= pivots.NUM_PIVOT_CANDIDATES
    ).withColumns(
        {"chunk": explode(sequence(lit(0), col("chunks") - 1)), "is_member": lit(False)}
    )
    chunked_df = members_df.withColumns(
        {"chunk": pmod(_draw(), "chunks").cast("int"), "is_member": lit(True)}
    )
    columns = ("region", "chunk", "is_member", "doc_id", "shingles")
    combined_df = candidates_df.select(*columns).union(chunked_df.select(*columns))
    schema = "region bigint, doc_id bigint, shingles binary, cells array<bigint>, core bigint"
    assigned_df = map_batches(
        combined_df.repartition(*columns[:2]).sortWithinPartitions(*columns),
        assign_partition,
        schema,
    )
    return materialize(assigned_df.withColumn("bytes", _bytes()))


def _build_core_edges(assigned_df: DataFrame) -> DataFrame:
    core_df = assigned_df.filter(col("core").isNotNull())
    return core_df.select(col("core").alias("a"), col("doc_id").alias("b"))


def _find_splittable_regions(assigned_df: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells leaves substantially fewer pairs to compare."""
    replicas_df = assigned_df.select(
        "region", posexplode("cells").alias("copy", "cell")
    )
    cell_sizes_df = replicas_df.groupBy("region", "cell").agg(
        count("*").cast("double").alias("size"),
        count_if(col("copy") == 0).alias("firsts"),
    )
    should_split = (
        F.sum(col("size") ** 2) < pivots.MAX_SPLIT_COST_RATIO * F.sum("firsts") ** 2
    )
    return materialize(
        cell_sizes_df.groupBy("region")
        .agg(should_split.alias("pays"))
        .filter("pays")
        .drop("pays")
    )


def _tile_regions(assigned_df: DataFrame, region_bytes: int) -> DataFrame:
    """Tile unsplittable regions for a block nested-loop join, with one small region per chunk pair.

    An unsplittable region is mostly a single cluster of near-duplicates. Its core is already
    connected, so core chunks (negative IDs) are paired only with non-core chunks, never each other.
    """
    assigned_df = assigned_df.withColumn("in_core", col("core").isNotNull())
    group_chunks_df = assigned_df.groupBy("region", "in_core").agg(
        _chunk_count(region_bytes // 2).alias("n")
    )
    chunk_counts_df = group_chunks_df.groupBy("region").agg(
        F.sum(when(col("in_core"), col("n")).otherwise(0)).alias("core_chunks"),
        F.sum(when(~col("in_core"), col("n")).otherwise(0)).alias("rest_chunks"),
    )
    in_core = col("in_core")
    chunk_id = when(in_core, -1 - pmod(_draw(), "core_chunks")).otherwise(
        pmod(_draw(), "rest_chunks")
    )
    paired_chunk_ids = sequence(
        when(in_core, 0).otherwise(-col("core_chunks")), col("rest_chunks") - 1
    )
    paired_df = assigned_df.join(
        materialize(chunk_counts_df.filter("rest_chunks > 0")), "region"
    ).select(
        *_MEMBER_COLUMNS,
        chunk_id.alias("own"),
        explode(paired_chunk_ids).alias("other")
    )
    tile_id = xxhash64("region", least("own", "other"), greatest("own", "other"))
    return paired_df.withColumn("region", tile_id)


def _draw() -> Column:
    return xxhash64("region", "doc_id", "shingles")


def _unpack_shingle_sets(packed: tuple[bytes, ...]) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in packed]
