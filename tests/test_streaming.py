"""Tests for streaming jobs with restarts, out-of-order rows and failures before commit."""

import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsift import catalog, equivalent_sql, session
from cardsift.layout import EVENT_TIME_COL
from cardsift.sources import workspace
from cardsift.sources.batches import KeyedTable
from cardsift.sources.parted import PartitionedTable
from cardsift.sources.tables import DELIVERIES, HISTORY, LABEL_UPDATES
from cardsift.streaming import deliveries, queries
from cardsift.streaming.job import StreamJob, deduplicate_within_batches
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    delete_last_commit,
    collect_rows,
    stop_before_commit,
)

STREAMING_QUERIES = [
    query
    for query in catalog.discover_queries().values()
    if query.package == "streaming"
]


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.name)
def test_restarts_and_replays_do_not_lose_or_duplicate_rows(spark, tmp_path, query):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    for slice_index in range(3):
        for table, rows in awkward.make_all_tables().items():
            # This job derives its bounds from the history table, so keep it fixed across runs.
            if table is HISTORY and query.name == "stream_curate_deliveries":
                add_parquet_file(table, data_dir, [] if slice_index else rows)
            else:
                add_parquet_file(table, data_dir, rows[slice_index::3])
        result = query.run(spark, str(data_dir), str(job_dir))
        if slice_index == 1:
            delete_last_commit(job_dir)
    assert_matches_sql(
        result, str(data_dir), equivalent_sql.load("streaming", query.name)
    )


@pytest.mark.parametrize(
    "name, stop_at",
    [
        ("stream_card_state", "cards/"),
        ("stream_fast_alerts", "alerts/"),
        ("stream_card_bursts", "cells/"),
        ("stream_label_matches", "matches/"),
        ("stream_label_matches", "sales/"),
        ("stream_label_matches", "verdicts/"),
    ],
)
def test_failed_batch_write_is_retried_on_restart(spark, tmp_path, name, stop_at):
    job = getattr(queries, name)
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    awkward.write_table_slice(data_dir, 0, 2)
    job(spark, str(data_dir), job_dir)
    awkward.write_table_slice(data_dir, 1, 2)
    with stop_before_commit(stop_at, StreamingQueryException):
        job(spark, str(data_dir), job_dir)
    assert_matches_sql(
        job(spark, str(data_dir), job_dir),
        str(data_dir),
        equivalent_sql.load("streaming", name),
    )


@pytest.mark.parametrize("name", ["stream_card_state", "stream_deduplicate"])
def test_cluster_uses_rocksdb_state_store(spark, tmp_path, monkeypatch, name):
    workspace.get_checkpoint_dir(spark)
    monkeypatch.setattr(session, "is_local", lambda _: False)
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    for slice_index in range(2):
        awkward.write_table_slice(data_dir, slice_index, 2)
        result = getattr(queries, name)(spark, str(data_dir), str(job_dir))
    assert_matches_sql(result, str(data_dir), equivalent_sql.load("streaming", name))
    assert "RocksDB" in next(job_dir.glob("checkpoints/*/offsets/1")).read_text()
    assert spark.conf.get(session.STATE_STORE_PROVIDER_KEY, None) is None


def test_late_row_triggers_alert_for_processed_row_across_midnight(spark, tmp_path):
    def ingest_and_get_alerts(*timestamps: int) -> list[tuple]:
        add_parquet_file(
            HISTORY,
            tmp_path,
            [
                {"cc_num": "1", "trans_num": f"t{ts}", "unix_time": ts}
                for ts in timestamps
            ],
        )
        alerts_df = queries.stream_fast_alerts(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return sorted(collect_rows(alerts_df.select("unix_time")))

    assert ingest_and_get_alerts(86_405, 86_415) == []
    assert ingest_and_get_alerts(86_396, 86_405) == [(86_405,)]
    assert ingest_and_get_alerts(86_399, 86_396) == [(86_399,), (86_405,)]


def test_label_updates_join_transactions_without_full_history_scan(
    spark, tmp_path, monkeypatch
):
    start = at("2023-01-01 00:00:00")
    scanned_row_counts = []

    def make_transaction(trans_num: str, day: int) -> dict:
        return {
            "trans_num": trans_num,
            "is_fraud": 0,
            EVENT_TIME_COL: start + timedelta(day),
        }

    def make_label_update(
        update_id: int, trans_num: str, day: int, seconds: int = 0
    ) -> dict:
        decided_at = start + timedelta(day, seconds)
        return {
            "update_id": update_id,
            "trans_num": trans_num,
            "is_fraud": 1,
            "decided_at": decided_at,
        }

    def ingest_and_get_matches(
        transactions: list[dict], label_updates: list[dict]
    ) -> list[int]:
        add_parquet_file(HISTORY, tmp_path, transactions)
        add_parquet_file(LABEL_UPDATES, tmp_path, label_updates)
        matches_df = queries.stream_label_matches(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return sorted(
            update_id for (update_id,) in collect_rows(matches_df.select("update_id"))
        )

    def read_and_count(table, parts=None, original_read=PartitionedTable.read):
        df = original_read(table, parts)
        if table.path.endswith("sales"):
            scanned_row_counts.append(df.count())
        return df

    # Cover pairs exactly 30 days apart for each day of the week, in both arrival orders.
    week = range(7)
    early_updates = [make_label_update(day, f"late{day}", 130 + day) for day in week]
    assert (
        ingest_and_get_matches(
            [make_transaction(f"t{day}", day) for day in range(365)], early_updates
        )
        == []
    )
    monkeypatch.setattr(PartitionedTable, "read", read_and_count)
    late_transactions = [make_transaction(f"late{day}", 100 + day) for day in week]
    in_window_updates = [
        make_label_update(7 + day, f"t{200 + day}", 230 + day) for day in week
    ]
    out_of_window_updates = [
        make_label_update(20, "t200", 230, 1),
        make_label_update(21, "t231", 231, -1),
    ]
    assert ingest_and_get_matches(
        late_transactions, in_window_updates + out_of_window_updates
    ) == list(range(14))
    assert ingest_and_get_matches(late_transactions, in_window_updates) == list(
        range(14)
    )
    assert 30 < max(scanned_row_counts) <= 7 * 7


def test_rows_past_lateness_threshold_go_to_side_output(spark, awkward_dir, tmp_path):
    queries.stream_hourly_fraud(spark, awkward_dir, str(tmp_path))
    late_rows_sql = """
        SELECT trans_num, amt FROM clean
        WHERE delivered_at > trans_date_trans_time + INTERVAL 72 HOUR
    """
    late_df = spark.read.parquet(str(tmp_path / "late")).select("trans_num", "amt")
    assert late_df.count() > 0
    assert_matches_sql(
        late_df, awkward_dir, equivalent_sql.prepend_shared_views(late_rows_sql)
    )


def test_report_stays_readable_and_current_while_job_runs(
    spark, tmp_path, rules, schema
):
    row = {"cc_num": "1", "amt": "5", "is_fraud": "1", "category": "007"}
    add_parquet_file(DELIVERIES, tmp_path, [row])
    job = StreamJob(spark, str(tmp_path / "job"), every="100 milliseconds")
    job_args = job, DELIVERIES.stream(spark, str(tmp_path)), rules, schema
    job_thread = threading.Thread(target=deliveries.category_report, args=job_args)
    report = KeyedTable(spark, job.path("report"), ["category"])

    def wait_for_report(batch_id: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while not report.changes.has(batch_id) and time.monotonic() < deadline:
            time.sleep(0.1)
        return collect_rows(report.read())

    job_thread.start()
    try:
        assert wait_for_report(0) == [("007", 1, 1, 100.0)]
        add_parquet_file(DELIVERIES, tmp_path, [row | {"is_fraud": "0"}])
        assert wait_for_report(1) == [("007", 2, 1, 50.0)]
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()


def test_missing_table_raises_and_empty_table_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_card_state(spark, str(tmp_path))
    Path(DELIVERIES.path(str(tmp_path))).mkdir()
    assert queries.stream_card_state(spark, str(tmp_path)).isEmpty()


def test_rows_are_deduplicated_within_each_partition(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) AS odd", "'x' AS text"
    )
    assert_same_rows(deduplicate_within_batches(df), [(None, "x"), (1, "x")] * 3)
