"""Test daily close shuffle and I/O volume on synthetic data with few restated or relabeled rows."""

import pyarrow.parquet as pq
import pytest

from cardsift.operators import joins, sieve
from cardsift.plans import closing, queries
from cardsift.sources.batches import BatchDirectory
from cardsift.sources.layered import LayeredTable
from cardsift.sources.tables import DELIVERIES, HISTORY, LABEL_UPDATES
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    get_parquet_file_sizes,
    make_df,
    get_executed_plan,
)


@pytest.fixture
def shuffled(monkeypatch, no_broadcast):
    """Record the input row count of each ranking step in the daily close and each salted join."""
    row_counts = []

    def with_row_count(func):
        def wrapper(df, *args):
            row_counts.append(df.count())
            return func(df, *args)

        return wrapper

    monkeypatch.setattr(closing, "top_per_group", with_row_count(closing.top_per_group))
    monkeypatch.setattr(joins, "SaltedRows", with_row_count(joins.SaltedRows))
    return row_counts


def close(spark, tmp_path, day, history_ids=(), delivered_ids=(), relabeled_ids=()):
    """Run the daily close. Amounts are 2 in history and 3 in deliveries; all updates mark fraud."""
    data_dir = tmp_path / day
    defaults = {"cc_num": "a", "category": "fuel"}
    history_row = {**defaults, "amt": 2.0, "is_fraud": 0}
    delivery_row = {
        **defaults,
        "amt": "3",
        "is_fraud": "0",
        "source_file": day,
        "delivered_at": at(day),
    }
    add_parquet_file(
        HISTORY, data_dir, [{**history_row, "trans_num": f"t{n}"} for n in history_ids]
    )
    add_parquet_file(
        DELIVERIES,
        data_dir,
        [{**delivery_row, "trans_num": f"t{n}"} for n in delivered_ids],
    )
    add_parquet_file(
        LABEL_UPDATES, data_dir, [(n, f"t{n}", 1, at(day)) for n in relabeled_ids]
    )
    return queries.daily_close(spark, str(data_dir), str(tmp_path / "job"))


def test_initial_close_writes_each_row_once(spark, tmp_path, shuffled):
    report_df = close(
        spark, tmp_path, "2024-01-01", range(1000), range(990, 2000), range(5)
    )
    assert_same_rows(report_df, [("fuel", 2000, 5, 5, 990 * 2.0 + 1010 * 3.0)])
    files = get_parquet_file_sizes(tmp_path / "job" / "merged")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2000
    assert max(shuffled) < 100


def test_incremental_close_shuffles_only_affected_ids(spark, tmp_path, shuffled):
    close(spark, tmp_path, "2024-01-01", range(1000), range(1000, 2000), range(5))
    shuffled.clear()
    report_df = close(
        spark, tmp_path, "2024-01-02", (), [*range(10), 2000], range(3, 8)
    )
    assert_same_rows(report_df, [("fuel", 2001, 8, 8, 990 * 2.0 + 1011 * 3.0)])
    assert max(shuffled) < 100


def test_publishing_scans_merged_rows_three_times(
    spark, tmp_path, no_broadcast, layered_reads
):
    report_df = close(
        spark, tmp_path, "2024-01-01", range(1000), range(990, 2000), range(5)
    )
    assert_same_rows(report_df, [("fuel", 2000, 5, 5, 990 * 2.0 + 1010 * 3.0)])
    # One scan each for the outlier bounds, the rows that may have label updates, and the rest.
    assert layered_reads("merged") == 3 * 2000


def test_incremental_close_selects_affected_rows_once(
    spark, tmp_path, no_broadcast, layered_reads
):
    close(spark, tmp_path, "2024-01-01", range(1000), range(1000, 2000), range(5))
    rows_read_before = layered_reads("merged")
    report_df = close(spark, tmp_path, "2024-01-02", (), range(10))
    assert_same_rows(report_df, [("fuel", 2000, 5, 5, 990 * 2.0 + 1010 * 3.0)])
    # Merging takes two scans. Publishing takes four, plus four that look for delta layers. The
    # latter skip the base unless the scan is instrumented to count rows, as it is here.
    assert layered_reads("merged") - rows_read_before == 2 * 2000 + 8 * 2010


@pytest.mark.parametrize(("most_named", "is_skipping"), [(3, True), (2, False)])
def test_failed_deliveries_are_fully_quarantined_with_pushdown_for_few_files(
    spark, tmp_path, monkeypatch, most_named, is_skipping
):
    plans, original_write = {}, BatchDirectory.write

    def capture_plan_and_write(batch_dir, batch_id, df):
        plans[batch_dir.path] = get_executed_plan(df)
        original_write(batch_dir, batch_id, df)

    monkeypatch.setattr(BatchDirectory, "write", capture_plan_and_write)
    monkeypatch.setattr(closing, "MOST_NAMED_FILES", most_named)
    rows = [
        ("a", "t", "1"),
        ("a", None, "x"),
        ("a", None, "x"),
        ("", "", None),
        (None, "u", "x"),
    ]
    columns = ("source_file", "trans_num", "amt")
    defaults = {"cc_num": "a", "is_fraud": "0"}
    add_parquet_file(
        DELIVERIES,
        tmp_path / "2024-01-01",
        [dict(zip(columns, row), **defaults) for row in rows],
    )
    assert_same_rows(
        close(spark, tmp_path, "2024-01-01", (), [1]), [("fuel", 1, 0, 0, 3.0)]
    )
    quarantine = BatchDirectory(spark, str(tmp_path / "job" / "held"))
    assert_same_rows(quarantine.read().select(*columns), rows[:-1])
    assert ("In(source_file" in plans[quarantine.path]) == is_skipping


def test_saturated_bloom_filter_does_not_change_results(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(sieve, "MOST_WORDS", 1)
    report_df = close(
        spark, tmp_path, "2024-01-01", range(1000), range(900, 2000), range(200)
    )
    assert_same_rows(report_df, [("fuel", 2000, 200, 200, 900 * 2.0 + 1100 * 3.0)])


def test_layered_read_avoids_shuffling_unchanged_rows(spark, tmp_path, shuffled):
    table = LayeredTable(spark, str(tmp_path), "id")
    ddl = "id int, amt int"
    table.start(make_df(spark, ddl, [(n, 0) for n in range(2000)]))
    table.replace(make_df(spark, ddl, [(n, 1) for n in range(10)]))
    assert_same_rows(table.read(), [(n, int(n < 10)) for n in range(2000)])
    assert_same_rows(
        table.read(make_df(spark, "id int", [(9,), (10,)])), [(9, 1), (10, 0)]
    )
    assert max(shuffled) < 100
