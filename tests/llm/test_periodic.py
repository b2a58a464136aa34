"""Test periodic run detection on synthetic texts against a brute-force search over all periods."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import create_map, inline, lit

from cardsift.llm import periodic
from cardsift.llm.periodic import diagonals
from cardsift.llm.periodic.occurrences import MismatchIndex
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows


def brute_force_periodic_runs(words, min_length=12, min_repeats=2) -> list[tuple]:
    runs = diagonals.scan([word.encode() for word in words], min_length, min_repeats)
    return sorted(runs, key=lambda run: run[::2])


def nested(rng: random.Random, depth: int) -> list[str]:
    """Generate words with nested repetitions, truncating each level to a random length."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [word for _ in range(rng.randint(1, 2)) for word in nested(rng, depth - 1)]
    return (unit * 5)[: rng.randint(len(unit), 5 * len(unit))]


@pytest.mark.parametrize("min_length", [2, 5])
def test_all_short_binary_sequences_match_reference(min_length):
    for words in product("ab", repeat=10):
        assert brute_force_periodic_runs(words, min_length) == plain.runs(
            words, min_length
        )


@pytest.mark.parametrize("limits", [(12, 2), (7, 2), (10, 3)])
def test_nested_and_overlapping_runs(limits):
    rng = random.Random(0)
    for _ in range(150):
        words = nested(rng, 3)[:150] + nested(rng, 2)
        assert brute_force_periodic_runs(words, *limits) == plain.runs(words, *limits)


@pytest.mark.parametrize("ratio", [2, 3])
@pytest.mark.parametrize("limits", [(2, 2), (12, 2), (10, 3)])
def test_narrow_bands_yield_same_runs_ordered_by_end_position(
    monkeypatch, ratio, limits
):
    monkeypatch.setattr(diagonals, "BAND_RATIO", ratio)
    rng = random.Random(1)
    for _ in range(60):
        words = nested(rng, 3)[:150] + nested(rng, 2)
        assert brute_force_periodic_runs(words, *limits) == plain.runs(words, *limits)
        runs = diagonals.scan([word.encode() for word in words], *limits)
        ends = [run.start + run.length for run in runs]
        assert ends == sorted(ends)


@pytest.mark.parametrize("period", [383, 384, 385])
def test_tandem_repeat_at_band_boundary_is_reported_once(period):
    unit = [f"w{i}" for i in range(period)]
    assert brute_force_periodic_runs(unit * 2) == [(0, 2 * period, period)]
    assert brute_force_periodic_runs([*unit, *unit[:-1], "end"]) == []


@pytest.fixture
def visits(monkeypatch) -> list[tuple[int, int]]:
    """Record the position and number of lags returned for each `MismatchIndex.lags` call."""
    calls = []

    def spy_lags(self, position, original_lags=MismatchIndex.lags):
        result = original_lags(self, position)
        calls.append((position, len(result)))
        return result

    monkeypatch.setattr(MismatchIndex, "lags", spy_lags)
    return calls


def test_long_binary_sequence_visits_few_diagonals(visits):
    half = random.Random(0).choices("01", k=30_000)
    assert (0, 60_000, 30_000) in brute_force_periodic_runs(half * 2)
    assert sum(count for _, count in visits) < 10 * 60_000


def test_scan_cost_is_linear_for_two_long_single_word_runs(visits):
    words = ["a"] * 100_000 + ["b"] + ["a"] * 100_000
    assert brute_force_periodic_runs(words) == [(0, 100_000, 1), (100_001, 100_000, 1)]
    assert sum(count for _, count in visits) < 10 * len(words)


def test_adjacent_runs_contain_tandem_repeats_of_every_odd_period(visits):
    def make_adjacent_runs(repeats: int) -> list[str]:
        return ["a", "b"] * repeats + ["a"] + ["a", "b"] * repeats

    assert brute_force_periodic_runs(make_adjacent_runs(250)) == plain.runs(
        make_adjacent_runs(250)
    )
    periods = [
        period for _, _, period in brute_force_periodic_runs(make_adjacent_runs(20_000))
    ]
    assert sorted(periods) == [2, 2, *range(7, 40_000, 2)]
    assert sum(count for _, count in visits) < 10 * 80_000


def test_scan_yields_runs_lazily(visits):
    assert next(diagonals.scan([b"a"] * 12 + [b"b", b"c"] * 50, 12, 2)) == (0, 12, 1)
    assert max(position for position, _ in visits) < 12


def test_removes_repeats_and_preserves_other_text(spark):
    texts = [
        " Intro\n" + "buy now " * 6 + "buy\n\nend. ",
        "ha " * 11,
        "Ha " + "ha " * 11,
    ]
    actual = periodic.find_runs(documents(spark, texts))
    run = {"start": 1, "length": 13, "period": 2}
    expected = [
        (0, [run], 15, 11, " Intro\nbuy now\n\nend. "),
        (1, [], 11, 0, texts[1]),
    ]
    assert_same_rows(actual, [*expected, (2, [], 12, 0, texts[2])])
    assert "Exchange" not in get_executed_plan(actual)


def test_edge_case_rows_are_processed_independently(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "é x\t" * 13)] * 2]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    docs = docs.withColumn("runs", create_map(lit(1), lit(2)))
    actual = collect_rows(periodic.find_runs(docs))
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in rows] and actual[0][
        4
    ] is None
    for (_, text), (_, runs, n_words, n_dropped, collapsed_text) in zip(rows, actual):
        words = split_words(text)
        assert [tuple(run.values()) for run in runs] == (expected := plain.runs(words))
        assert split_words(collapsed_text) == plain.collapse_repeats(words, expected)
        assert (n_words, n_dropped) == (
            len(words),
            len(words) - len(split_words(collapsed_text)),
        )
    collapsed = periodic.collapse_runs(docs)
    assert collect_rows(collapsed.select("text")) == [row[4:] for row in actual]
    assert collect_rows(collapsed.drop("text")) == collect_rows(docs.drop("text"))


def test_long_texts_are_not_truncated(spark):
    words = make_random_words(random.Random(0), 400_000, vocabulary=500)
    texts = [" ".join(words + words[-150_000:]), "again " * 50_000]
    actual = periodic.find_runs(documents(spark, texts)).select(
        "doc_id", inline("runs")
    )
    assert_same_rows(actual, [(0, 250_000, 300_000, 150_000), (1, 0, 50_000, 1)])


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert collect_rows(periodic.find_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="two repeats"):
        periodic.collapse_runs(documents(spark, []), min_repeats=1)
