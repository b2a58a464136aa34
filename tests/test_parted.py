"""Tests for partition-level table updates and the jobs that store state in partitioned tables."""

from collections import Counter
from pathlib import Path

from pyspark.sql.functions import col, desc, input_file_name, spark_partition_id

from cardsift import cli, equivalent_sql
from cardsift.config import shipped
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.plans import queries, star
from cardsift.sources import datasets, parted, workspace
from cardsift.sources.parted import PartitionedTable
from cardsift.sources.tables import DELIVERIES, HISTORY, LABEL_UPDATES
from cardsift.streaming import alerts
from cardsift.streaming import queries as streams
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    session_setting,
    stop_before_commit,
)

SCHEMA = "amt int, category string"
CATEGORIES = ["007", "food/drink", "fee=late", "fuel ", "%41", "_x", "{a,b}*", "é"]


def test_replace_rewrites_only_target_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path))
    rows = list(enumerate(CATEGORIES))
    table.append(make_df(spark, SCHEMA, rows), col("category"))
    for row in rows:
        assert collect_rows(table.read([row[1], "absent"])) == [row]
    dirs_before = set(table.folders())
    table.replace(
        ["007", "é"], make_df(spark, SCHEMA, [(9, "007")]), col("category"), note=1
    )
    reopened = PartitionedTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(9, "007"), *rows[1:-1]])
    assert len(set(reopened.folders()) - dirs_before) == 1 and reopened.notes == {
        "note": 1
    }

    reopened.expire()
    assert len(table.superseded()) == 2
    table.expire()
    assert not table.superseded()


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parted, "MOST_FOLDERS", 2)
    table = PartitionedTable(spark, str(tmp_path))
    for amt in range(7):
        table.append(make_df(spark, SCHEMA, [(amt, "a")]), col("category"))
    assert_same_rows(table.read(), [(amt, "a") for amt in range(7)])
    assert len(table.folders()) + len(table.superseded()) <= 4


def test_micro_batch_reads_only_its_weekly_partition(spark, tmp_path, monkeypatch):
    dirs_read_per_batch = []
    original_read = PartitionedTable.read

    def read_spy(table, parts=None):
        if parts is not None:
            dirs_read_per_batch[-1] += len(table.folders(parts))
        return original_read(table, parts)

    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    for week in range(4):
        start = week * alerts.PARTITION_SECONDS + 1000
        rows = [
            {"cc_num": "1", "trans_num": f"t{t}", "unix_time": t}
            for t in (start, start + 1)
        ]
        add_parquet_file(HISTORY, tmp_path, rows)
        dirs_read_per_batch.append(0)
        alerts_df = streams.stream_fast_alerts(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert alerts_df.count() == week + 1
    assert dirs_read_per_batch == [1] * 4


def test_incremental_daily_close_matches_full_load_after_failures(spark, tmp_path):
    full_data_dir = tmp_path / "whole"
    job_dir = str(tmp_path / "job")
    awkward.write_tables(full_data_dir)
    tables = awkward.make_all_tables()
    files = sorted({row["source_file"] for row in tables[DELIVERIES]})
    for batch in range(2):
        day_dir = tmp_path / f"day{batch}"
        add_parquet_file(HISTORY, day_dir, [] if batch else tables[HISTORY])
        add_parquet_file(
            DELIVERIES,
            day_dir,
            [r for r in tables[DELIVERIES] if r["source_file"] in files[batch::2]],
        )
        add_parquet_file(LABEL_UPDATES, day_dir, tables[LABEL_UPDATES][batch::2])
        if batch:
            count_before = datasets.read_dataset(spark, f"{job_dir}/published").count()
            for commit_path in ("merged/_versions", "published/_versions"):
                with stop_before_commit(commit_path):
                    queries.daily_close(spark, str(day_dir), job_dir)
                assert (
                    datasets.read_dataset(spark, f"{job_dir}/published").count()
                    == count_before
                    > 0
                )
        report_df = queries.daily_close(spark, str(day_dir), job_dir)
    assert_matches_sql(
        report_df, str(full_data_dir), equivalent_sql.load("plans", "daily_close")
    )
    published_df = datasets.read_dataset(spark, f"{job_dir}/published")
    assert not {"acct_num", "profile"} & set(published_df.columns)


def test_star_schema_surrogate_keys_are_unique_and_stable(spark, awkward_dir, tmp_path):
    history_df = HISTORY.read(spark, awkward_dir)
    star_schema = star.StarSchema(spark, str(tmp_path))
    star_schema.publish(history_df.filter("amt > 20"))
    initial_members = {
        name: set(collect_rows(star_schema.dimension(name))) for name in star.DIMENSIONS
    }
    star_schema.publish(history_df)
    assert_same_rows(
        star_schema.flat().select(history_df.columns), collect_rows(history_df)
    )
    for name, columns in star.DIMENSIONS.items():
        members = collect_rows(star_schema.dimension(name))
        assert initial_members[name] <= set(members)
        assert len({row[0] for row in members}) == len(
            set(collect_rows(history_df.select(*columns)))
        )


def test_skewed_cardholder_facts_are_spread_across_partitions(
    spark, tmp_path, no_broadcast
):
    cards = ["company" if n % 3 == 0 else str(n) for n in range(3000)]
    rows = [{"cc_num": card, "trans_num": str(n)} for n, card in enumerate(cards)]
    history_df = make_df(spark, HISTORY.schema, rows)
    star_schema = star.StarSchema(spark, str(tmp_path))
    checkpoint_dir = Path(workspace.get_checkpoint_dir(spark).removeprefix("file:"))
    intermediates_before = set(checkpoint_dir.rglob("intermediate-*"))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        star_schema.publish(history_df)
        actual = collect_rows(
            star_schema.flat().select(*history_df.columns, spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in actual], collect_rows(history_df))
    fact_files = collect_rows(star_schema.facts().select(input_file_name()))
    for row_locations in (fact_files, [row[-1] for row in actual]):
        assert max(Counter(row_locations).values()) < cards.count("company")
    assert set(checkpoint_dir.rglob("intermediate-*")) == intermediates_before


def test_prefix_sum_carries_across_range_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result_df = with_exclusive_prefix_sum(
            spark.range(500), [desc("id")], col("id"), "before"
        )
        assert_same_rows(result_df, [(n, sum(range(n + 1, 500))) for n in range(500)])


def test_only_materialized_results_are_released(spark, awkward_dir):
    source_df = HISTORY.read(spark, awkward_dir)
    materialized_df = workspace.materialize(source_df)
    file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    workspace.release_materialized(source_df, materialized_df)
    assert not file.exists() and source_df.count() > 0


def test_cli_accepts_custom_rules_only_for_supported_queries(spark, tmp_path):
    add_parquet_file(
        DELIVERIES, tmp_path, [{"cc_num": "1", "amt": "500", "is_fraud": "0"}]
    )
    rules_path = tmp_path / "rules.toml"
    output_dir = str(tmp_path / "result")
    rules_path.write_text(
        shipped("rules").read_text(encoding="utf-8").replace("= 10000", "= 100")
    )
    for options, expected_flag in (([], 0), (["--rules", str(rules_path)], 1)):
        command = ["run", "screen_transactions", str(tmp_path), "--output", output_dir]
        assert cli.main([*command, *options]) == 0
        assert (
            datasets.read_dataset(spark, output_dir).first().possible_fraud_high_value
            == expected_flag
        )
    assert (
        cli.main(["run", "card_profiles", str(tmp_path), "--rules", str(rules_path)])
        == 2
    )
