"""Tests for change feed output, failure recovery and I/O cost, using synthetic transactions."""

from datetime import date

import pytest

from cardsift import equivalent_sql
from cardsift.plans import queries
from cardsift.plans.feed import ChangeFeed
from cardsift.sources.tables import DELIVERIES, HISTORY, LABEL_UPDATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_parquet_file_sizes,
    make_df,
    get_executed_plan,
    get_sample_data_dir,
    stop_before_commit,
)


def july_date(day: int) -> date:
    return date(2024, 7, day)


def row(day: int, trans_num: str, amt: str, label: str = "0") -> dict:
    delivered_at = at(f"{july_date(day)} 23:59:59")
    return dict(
        delivered_at=delivered_at,
        trans_num=trans_num,
        cc_num="1",
        amt=amt,
        is_fraud=label,
    )


def verdict(day: int, trans_num: str, label: int | None, decided: int) -> tuple:
    return day, trans_num, label, at(str(july_date(decided))), at(str(july_date(day)))


@pytest.fixture
def advance(spark, tmp_path, rules, schema):
    def advance_feed(rows=(), label_updates=(), history=None):
        feed = ChangeFeed(spark, str(tmp_path))
        history_df = make_df(spark, HISTORY.schema, []) if history is None else history
        deliveries_df = make_df(spark, DELIVERIES.schema, rows)
        input_dfs = deliveries_df, make_df(spark, LABEL_UPDATES.schema, label_updates)
        feed.advance(history_df, *input_dfs, rules, schema)
        return feed

    return advance_feed


def test_emits_only_effective_changes_and_buffers_early_label_updates(spark, advance):
    history_rows = [
        {"trans_num": "old", "amt": amt, "is_fraud": 0} for amt in (1.0, 2.0)
    ]
    advance(
        [
            row(1, "old", "2.0"),
            row(2, "old", "1"),
            row(2, "", "1"),
            row(2, "bad", "1,5"),
        ],
        [verdict(1, "new", 1, decided=9), verdict(2, "old", None, decided=9)],
        make_df(spark, HISTORY.schema, history_rows),
    )
    feed = advance(
        [row(3, "new", "5"), row(3, "new", "4"), row(5, "new", "6")],
        [verdict(4, "new", 0, decided=8), verdict(4, "old", 1, decided=1)],
    )
    expected = [
        (july_date(2), "old", "update", 2.0, 0, 1.0, 0),
        (july_date(3), "new", "insert", None, None, 5.0, 1),
        (july_date(4), "old", "update", 1.0, 0, 1.0, 1),
        (july_date(5), "new", "update", 5.0, 1, 6.0, 1),
    ]
    assert_same_rows(feed.changes(), expected)
    assert_same_rows(feed.changes(after=july_date(3)), expected[2:])
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        feed.changes(after=july_date(3))
    )


def test_published_days_are_immutable_and_late_data_moves_to_next_day(
    advance, tmp_path
):
    advance([row(2, "a", "1")])
    file_sizes = get_parquet_file_sizes(tmp_path)
    assert advance([row(2, "a", "1"), row(1, "a", "9")]).last_day() == july_date(2)
    assert get_parquet_file_sizes(tmp_path) == file_sizes
    changes_df = advance([row(1, "b", "2")]).changes(after=july_date(2))
    assert_same_rows(changes_df, [(july_date(3), "b", "insert", None, None, 2.0, 0)])


def test_discards_uncommitted_changes_from_interrupted_run(advance):
    advance([row(1, "a", "1")])
    with stop_before_commit("feed/_versions"):
        advance([row(2, "a", "2")])
    changes_df = (
        advance([row(3, "a", "3")]).changes().select("day", "old_amt", "new_amt")
    )
    assert_same_rows(changes_df, [(july_date(1), None, 1.0), (july_date(3), 1.0, 3.0)])


def test_feed_is_independent_of_batch_boundaries(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    job_dir = str(tmp_path)
    partial_df = queries.transaction_change_feed(
        spark, data_dir, job_dir, as_of=july_date(20)
    )
    assert partial_df.agg({"day": "max"}).first()[0] == july_date(20)
    with stop_before_commit("states/_versions"):
        queries.transaction_change_feed(spark, data_dir, job_dir)
    full_df = queries.transaction_change_feed(spark, data_dir, job_dir)
    assert_matches_sql(
        full_df, data_dir, equivalent_sql.load("plans", "transaction_change_feed")
    )


def test_large_batch_is_merged_into_state_without_being_reread(
    spark, advance, no_broadcast, layered_reads
):
    history_rows = [
        {"trans_num": f"t{n}", "amt": 1.0, "is_fraud": 0} for n in range(100)
    ]
    rows = [row(1, f"t{n}", "2") for n in range(90, 150)]
    assert (
        advance(rows, history=make_df(spark, HISTORY.schema, history_rows))
        .changes()
        .count()
        == 60
    )
    # Four scans: IDs with updates, the row count, rows that may be replaced, and the remaining rows.
    assert layered_reads("states") == 4 * 100


def test_transaction_state_resumes_from_last_effective_update(advance):
    undated_row = row(1, "a", "7") | {"delivered_at": None}
    rows = [undated_row, row(1, "a", "1"), *[row(2, "a", "2")] * 2, row(2, None, "9")]
    advance(rows, [verdict(3, "a", 1, decided=9), verdict(4, "a", 0, decided=8)])
    changes_df = advance([row(5, "a", "3")]).changes(after=july_date(2))
    expected = [
        (july_date(3), "a", "update", 2.0, 0, 2.0, 1),
        (july_date(5), "a", "update", 2.0, 1, 3.0, 1),
    ]
    assert_same_rows(changes_df, expected)


def test_incremental_run_has_low_write_amplification(spark, advance, tmp_path):
    advance(history=HISTORY.read(spark, get_sample_data_dir("sf0.1")))
    bytes_before = sum(get_parquet_file_sizes(tmp_path).values())
    assert advance([row(1, f"t{n}", "1") for n in range(500)]).changes().count() == 500
    assert sum(get_parquet_file_sizes(tmp_path).values()) < 1.05 * bytes_before
