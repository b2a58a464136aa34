"""Per-key window operations that stay parallel under data skew.

A window partitioned by card sends all rows of a corporate card to one task. `SkewAwareWindow`
range-partitions each skewed key into slices of roughly equal size and runs the window per slice.
Carry-in values from preceding slices are aggregated separately and merged in, so the results match
a plain window exactly, and the rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cardsift.operators import skew

PREVIOUS = "previous"

_FIRST_BOUNDARY = "_first_cut"
_BOUNDARIES = "_cuts"
_SLICE = "_slice"
_CARRY_IN = "_carried"
_IS_ROW = "_is_row"

# Window frames, as offsets from the current row.
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results. Both ignore nulls."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


class SkewAwareWindow:
    """A window partitioned by `key` and sorted by `order`, ascending with nulls first.

    Slice boundaries are sampled from `reference_df`, which only needs a distribution similar to the
    data processed later, so it can be the plain scan that data is derived from. Rows that tie on all
    `order` columns land in the same slice: deduplicate them or add a tiebreaker column.
    """

    def __init__(
        self, reference_df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._order = list(order)
        # There is at most one boundary per split, so all skewed-key metadata is safe to broadcast.
        skewed_keys = self._find_large_keys(reference_df).toArrow()
        self._has_large_tie = any(skewed_keys["has_large_tie"].to_pylist())
        self._has_large_instant = any(skewed_keys["has_large_instant"].to_pylist())
        self._slice_key = [*key, _SLICE] if len(skewed_keys) else self._key

        # Store all boundaries in one constant array and keep only an offset and length per key.
        # Joining the boundaries themselves to the rows would copy them once per row.
        spark = reference_df.sparkSession
        boundaries = skewed_keys["cuts"].combine_chunks()
        key_ranges = skewed_keys.select(self._key).append_column(
            _FIRST_BOUNDARY, boundaries.offsets[:-1]
        )
        key_ranges = key_ranges.append_column(_BOUNDARIES, boundaries.value_lengths())
        self._large_keys = spark.createDataFrame(key_ranges)
        all_boundaries = pa.ListArray.from_arrays(
            [0, len(boundaries.values)], boundaries.values
        )
        self._cuts = spark.createDataFrame(pa.table({"cuts": all_boundaries})).scalar()
        self._search_steps = max(
            boundaries.value_lengths().to_pylist(), default=0
        ).bit_length()

    def with_previous(
        self,
        df: DataFrame,
        distinct: bool = False,
        extremes: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add `previous`, a struct of the preceding row's `order` columns (null on a key's first row).

        With `distinct`, identical rows are deduplicated. This reuses the window's shuffle and adds
        another only if there are too many duplicates for one task. The same shuffle can also
        replace each column in `extremes` with its `MIN` or `MAX` over the whole key.
        """
        extremes = extremes or {}
        partitioned_df = self._placed(
            df.distinct() if distinct and self._has_large_tie else df
        )
        if distinct:
            partitioned_df = partitioned_df.distinct()
        positions_df = df.withColumn(PREVIOUS, self._position())
        previous = coalesce(
            lag(self._position()).over(self._window()), col(_CARRY_IN)[PREVIOUS]
        )
        slice_window = self._window().rowsBetween(*_UNBOUNDED_FRAME)
        return (
            self._with_carried(
                partitioned_df, positions_df, {PREVIOUS: MAX}, overall=extremes
            )
            .withColumns({PREVIOUS: previous, **_merged(extremes, slice_window)})
            .select(*df.columns, PREVIOUS)
        )

    def with_running(
        self, df: DataFrame, aggs: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Replace each column in `aggs` with its running aggregate, including the row and its ties."""
        return self._accumulate(df, df, aggs, self._up_to_row())

    def with_earlier(
        self, df: DataFrame, aggs: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Replace each column in `aggs` with its aggregate over preceding rows. Rows must not tie."""
        return self._accumulate(
            df, df, aggs, self._window().rowsBetween(*_PRECEDING_FRAME)
        )

    def as_of(
        self,
        df: DataFrame,
        events_df: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Add to each row the aggregates of its key's events at or before the row's timestamp.

        The first `order` column is the timestamp; events do not need the others. Aggregates are null
        if no events match. Both sides are sorted together, so the cost does not depend on how many
        events match a row.
        """
        time_col, *tiebreakers = self._order
        # Null tiebreakers sort an event ahead of the rows with the same timestamp.
        null_cols = [
            lit(None).cast(df.schema[name].dataType).alias(name) for name in tiebreakers
        ]
        events_df = events_df.select(*self._key, time_col, *null_cols, *aggs)
        merged_events_df = events_df
        if self._has_large_instant:
            merged_events_df = events_df.groupBy(*self._key, *self._order).agg(
                *_aggregate_exprs(aggs)
            )
        union_df = df.withColumn(_IS_ROW, lit(True)).unionByName(
            merged_events_df, allowMissingColumns=True
        )
        accumulated_df = self._accumulate(union_df, events_df, aggs, self._up_to_row())
        return accumulated_df.filter(_IS_ROW).drop(_IS_ROW)

    def _find_large_keys(self, reference_df: DataFrame) -> DataFrame:
        """Return the keys that span at least one full split, along with their split boundaries."""
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(*self._order)
        )
        is_boundary = pmod(row_number, lit(skew.SAMPLE_ROWS_PER_SPLIT)) == 0
        boundaries = collect_set("end")
        timestamps = collect_set(struct(col("end")[self._order[0]]))
        return (
            skew.sample_for_skew(reference_df.select(*self._key, *self._order))
            .select(*self._key, when(is_boundary, self._position()).alias("end"))
            .dropna(subset=["end"])
            .groupBy(*self._key)
            .agg(
                sort_array(boundaries).alias("cuts"),
                (size(boundaries) < count("*")).alias("has_large_tie"),
                (size(timestamps) < count("*")).alias("has_large_instant"),
            )
        )

    def _accumulate(
        self,
        df: DataFrame,
        carry_source_df: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
        window: WindowSpec,
    ) -> DataFrame:
        with_carry_df = self._with_carried(
            self._placed(df), carry_source_df, aggs, overall={}
        )
        return with_carry_df.withColumns(_merged(aggs, window)).select(*df.columns)

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._sliced(df, "left").repartition(*self._slice_key)

    def _with_carried(
        self,
        partitioned_df: DataFrame,
        carry_source_df: DataFrame,
        preceding: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Add carry-in aggregates of `carry_source_df`, over preceding and all slices, to skewed keys."""
        if not self._search_steps:
            # No key is skewed, so there is no carry-in and no need to scan its source.
            carry_source_df = carry_source_df.limit(0)
        slice_ids = explode(sequence(lit(0), _BOUNDARIES)).alias(_SLICE)
        slice_aggs_df = (
            self._sliced(carry_source_df, "inner")
            .select(*self._key, _SLICE, *preceding, *overall)
            .unionByName(
                self._large_keys.select(*self._key, slice_ids), allowMissingColumns=True
            )
            .groupBy(*self._key, _SLICE)
            .agg(*_aggregate_exprs(preceding), *_aggregate_exprs(overall))
        )
        key_window = Window.partitionBy(*self._key).orderBy(_SLICE)
        carry_exprs = (
            agg.aggregate(name).over(key_window.rowsBetween(*frame)).alias(name)
            for aggs, frame in (
                (preceding, _PRECEDING_FRAME),
                (overall, _UNBOUNDED_FRAME),
            )
            for name, agg in aggs.items()
        )
        carry_in_df = slice_aggs_df.select(
            *self._slice_key, struct(*carry_exprs).alias(_CARRY_IN)
        )
        return partitioned_df.join(broadcast(carry_in_df), self._slice_key, "left")

    def _sliced(self, df: DataFrame, how: str) -> DataFrame:
        """Assign each row a slice ID by binary search over the boundaries; unskewed keys get 0."""
        df = df.join(broadcast(self._large_keys), self._key, how).withColumn(
            _SLICE, lit(0)
        )
        current_slice = col(_SLICE)
        position = self._position()
        for power in reversed(range(self._search_steps)):
            candidate_slice = current_slice + 2**power
            boundary = get(self._cuts, col(_FIRST_BOUNDARY) + candidate_slice - 1)
            is_past_boundary = (candidate_slice <= col(_BOUNDARIES)) & (
                boundary < position
            )
            df = df.withColumn(
                _SLICE, when(is_past_boundary, candidate_slice).otherwise(current_slice)
            )
        # `explode` acts as an optimization barrier. The optimizer traces a join key back through
        # projections, and each step above would otherwise triple the size of the resulting expression.
        return df.withColumn(_SLICE, explode(array(current_slice))).drop(
            _FIRST_BOUNDARY, _BOUNDARIES
        )

    def _position(self) -> Column:
        return struct(*self._order)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key).orderBy(*self._order)

    def _up_to_row(self) -> WindowSpec:
        return self._window().rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _aggregate_exprs(aggs: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [agg.aggregate(name).alias(name) for name, agg in aggs.items()]


def _merged(
    aggs: Mapping[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    """Merge each aggregate over the slice-local window with its carry-in from other slices."""
    return {
        name: agg.merge(col(_CARRY_IN)[name], agg.aggregate(name).over(window))
        for name, agg in aggs.items()
    }
