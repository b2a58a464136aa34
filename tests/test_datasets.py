"""Tests for publishing, restoring, compacting and expiring dataset versions, including failures."""

import json
import random
import subprocess
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import lit, raise_error

from cardsift.config import ConfigError
from cardsift.layout import EVENT_TIME_COL
from cardsift.plans import compaction, incremental
from cardsift.sources import datasets, layered, storage
from cardsift.sources.datasets import (
    ConcurrentChangeError,
    VersionedDataset,
    NotPublishedError,
)
from cardsift.sources.layered import LayeredTable
from cardsift.sources.tables import DELIVERIES, HISTORY
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_file_sizes,
    make_df,
    collect_rows,
    stop_before_commit,
)

SCHEMA = "amt int, category string"
OLD = [(1, "a"), (2, "007")]
NEW = [(3, "007"), (4, "c")]
LATE = [(5, "a")]
ACTIONS = ["publish", "append", "restore", "compact"]
EDGE_CASE_CATEGORIES = [
    "007",
    "a/b",
    "fee=late",
    "fuel ",
    "%41",
    "_x",
    "{a,b}*",
    "é+",
    "a:b",
    None,
]


@pytest.fixture
def dataset(spark, tmp_path) -> VersionedDataset:
    published = VersionedDataset(spark, str(tmp_path / "published"))
    published.publish(make_df(spark, SCHEMA, OLD), ["category"])
    return published


def get_file_row_counts(dataset: VersionedDataset) -> list[int]:
    return sorted(
        row.rows
        for row in compaction.count_rows_per_file(dataset, dataset.version()).collect()
    )


def test_each_version_is_readable_with_its_own_schema(spark, dataset, tmp_path):
    original_df = dataset.read()
    dataset.publish(
        make_df(spark, "other string", [("x",)]), compression="gzip", reason="trial"
    )
    file_sizes = get_parquet_file_sizes(tmp_path)
    dataset.restore(1)
    assert get_parquet_file_sizes(tmp_path) == file_sizes
    dataset.append(make_df(spark, SCHEMA, NEW).select("category", "amt"), ["category"])

    assert_same_rows(original_df, OLD)
    for version, rows in {
        1: OLD,
        2: [("x",)],
        3: OLD,
        4: OLD + NEW,
        None: OLD + NEW,
    }.items():
        assert_same_rows(datasets.read_dataset(spark, dataset.path, version), rows)
    assert [(v.action, v.based_on, v.notes) for v in dataset.history()] == [
        ("publish", None, {}),
        ("publish", None, {"reason": "trial"}),
        ("restore", 1, {}),
        ("append", 3, {}),
    ]
    with pytest.raises(NotPublishedError, match="no version 5"):
        dataset.restore(5)


@pytest.mark.parametrize("action", ACTIONS)
def test_failure_at_any_step_preserves_previous_version(spark, dataset, action):
    new_df = make_df(spark, SCHEMA, NEW)
    run_action, expected = {
        "publish": (lambda: dataset.publish(new_df, ["category"]), NEW),
        "append": (lambda: dataset.append(new_df, ["category"]), OLD + NEW),
        "restore": (lambda: dataset.restore(1), OLD),
        "compact": (lambda: compaction.compact(dataset, force=True), OLD),
    }[action]

    def inject_failure(operation):
        def wrapper(*args):
            if next(step_counter) == failing_step:
                raise InterruptedError
            return operation(*args)

        return wrapper

    with mock.patch.multiple(
        storage,
        write_text=inject_failure(storage.write_text),
        move=inject_failure(storage.move),
    ):
        for failing_step in count():
            step_counter = count()
            try:
                run_action()
                break
            except InterruptedError:
                assert dataset.numbers() == [1]
                assert_same_rows(dataset.read(), OLD)
    assert (
        failing_step >= 2
        and dataset.numbers() == [1, 2]
        and dataset.expire(keep=2) == []
    )
    assert_same_rows(dataset.read(), expected)
    assert_same_rows(dataset.read(1), OLD)


def test_failed_task_leaves_no_orphan_files(spark, dataset, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="broken"):
        dataset.publish(
            dataset.read().withColumn("amt", raise_error("broken").cast("int"))
        )
    assert set(tmp_path.rglob("*.parquet")) <= paths_before
    assert_same_rows(dataset.read(), OLD)


def change(
    dataset: VersionedDataset, action: str, rows: list[tuple], **metadata
) -> None:
    if action == "compact":
        current = dataset.version()
        dataset.refile(current, current.folders, dataset.scan(current).coalesce(1), 100)
    elif action == "restore":
        dataset.restore(1)
    else:
        getattr(dataset, action)(
            make_df(dataset.spark, SCHEMA, rows), ["category"], **metadata
        )


@contextmanager
def overtaken_by(*jobs: Callable[[], None]) -> Iterator[None]:
    """Simulate concurrent writers by running the next job just before each commit attempt."""
    publish_text = storage.publish_text
    pending_jobs = list(jobs)

    def publish_after_next_job(*args):
        if pending_jobs:
            with mock.patch.object(storage, "publish_text", publish_text):
                pending_jobs.pop(0)()
        publish_text(*args)

    with mock.patch.object(storage, "publish_text", publish_after_next_job):
        yield


@pytest.mark.parametrize("faster", ACTIONS)
@pytest.mark.parametrize("slower", ACTIONS)
def test_slower_concurrent_commit_rebases_or_aborts(dataset, slower, faster):
    expected_by_action = {
        "publish": NEW,
        "append": OLD + NEW,
        "restore": OLD,
        "compact": OLD,
    }
    expected_after_rebase = {
        ("append", "compact"): OLD + NEW,
        ("compact", "append"): OLD + LATE,
        ("compact", "publish"): LATE,
    }

    def run_faster_job():
        assert dataset.superseded() == []
        change(dataset, faster, NEW)

    if expected := expected_after_rebase.get((faster, slower)):
        with overtaken_by(run_faster_job):
            change(dataset, slower, LATE)
        assert [version.action for version in dataset.history()] == [
            "publish",
            faster,
            slower,
        ]
        assert_same_rows(dataset.read(), expected)
    else:
        with overtaken_by(run_faster_job), pytest.raises(ConcurrentChangeError):
            change(dataset, slower, LATE)
        assert dataset.numbers() == [1, 2]
        assert len(dataset.superseded(keep=2)) == (0 if slower == "restore" else 1)
    assert_same_rows(dataset.read(2), expected_by_action[faster])


def test_compaction_commits_after_concurrent_appends_and_expirations(dataset):
    for day in (1, 2):
        change(dataset, "append", [(day, "a")], last_day=day)

    def append_and_expire(day):
        change(dataset, "append", [(day, "a")], last_day=day)
        assert dataset.expire() == []

    with overtaken_by(partial(append_and_expire, 3), partial(append_and_expire, 4)):
        compacted = compaction.compact(dataset)
    assert (compacted.number, compacted.based_on, compacted.notes) == (
        6,
        5,
        {"last_day": 4},
    )
    assert len(dataset.superseded()) == 3 and dataset.expire() == []
    assert get_file_row_counts(dataset) == [1, 1, 1, 3]
    assert_same_rows(dataset.read(), OLD + [(day, "a") for day in (1, 2, 3, 4)])


def test_append_rebased_on_compaction_keeps_metadata_and_skips_expired_files(dataset):
    def compact_and_expire():
        change(dataset, "compact", [])
        assert dataset.expire() == []

    with overtaken_by(compact_and_expire):
        change(dataset, "append", NEW, last_day=1)
    assert dataset.notes() == {"last_day": 1}
    assert_same_rows(dataset.read(), OLD + NEW)


def test_interrupted_compaction_is_superseded_only_after_conflicting_commit(dataset):
    with stop_before_commit("_versions/2"):
        change(dataset, "compact", [])
    change(dataset, "append", NEW)
    assert dataset.superseded() == []
    change(dataset, "compact", [])
    (orphan_dir,) = dataset.superseded(keep=3)
    assert "_write=2-compact-" in orphan_dir


def test_append_requires_matching_schema_and_partitioning(spark, dataset):
    with pytest.raises(ConfigError, match="has the columns"):
        dataset.append(make_df(spark, "amt double, category string", []), ["category"])
    with pytest.raises(ConfigError, match="partitioned by"):
        dataset.append(make_df(spark, SCHEMA, NEW))


def test_expired_version_raises_instead_of_returning_partial_data(spark, dataset):
    for amt in (5, 6):
        dataset.append(make_df(spark, SCHEMA, [(amt, "a")]), ["category"])
    compaction.compact(dataset)
    assert dataset.superseded(keep=2) == [] and len(dataset.superseded()) == 3
    assert dataset.expire() == dataset.superseded() == []
    for operation in (dataset.read, dataset.restore):
        with pytest.raises(NotPublishedError, match="removed"):
            operation(1)
    assert_same_rows(dataset.read(), [*OLD, (5, "a"), (6, "a")])


@pytest.mark.parametrize("keys", [["category"], []], ids=["partitioned", "flat"])
def test_external_files_become_version_0_and_are_never_deleted(spark, tmp_path, keys):
    rows = [(n, "007") for n in range(6)] + [(6, "tidy")]
    writer = (
        make_df(spark, SCHEMA, rows)
        .write.option("maxRecordsPerFile", 1)
        .partitionBy(keys)
    )
    writer.parquet(str(tmp_path / "theirs"))
    dataset = VersionedDataset(spark, str(tmp_path / "theirs"))
    external_files = get_parquet_file_sizes(tmp_path)
    assert compaction.compact(dataset).based_on == 0
    assert get_file_row_counts(dataset) == ([1, 6] if keys else [7])
    assert len(dataset.expire()) == (1 if keys else len(external_files))
    assert external_files.items() <= get_parquet_file_sizes(tmp_path).items()
    for version in (0, 1):
        assert_same_rows(dataset.read(version), rows)


def test_external_readers_read_version_folders_without_mixing_versions(spark, dataset):
    dataset.publish(make_df(spark, SCHEMA, NEW), ["category"])
    file_globs = [f"{folder}/*.parquet" for folder in dataset.folders()]
    actual = duckdb.read_parquet(file_globs, hive_partitioning=True).select(
        "amt, category"
    )
    assert_same_rows(actual.fetchall(), NEW)
    assert spark.read.schema(SCHEMA).parquet(dataset.path).isEmpty()


def test_compaction_rewrites_only_fragmented_or_oversized_partitions(spark, tmp_path):
    row_counts = {"scattered": 12, "oversized": 45, "tidy": 2}
    dataset = VersionedDataset(spark, str(tmp_path))
    for day in range(6):
        rows = [
            {
                "category": name,
                "amt": 1.0,
                "is_fraud": 0,
                EVENT_TIME_COL: at(f"2024-01-0{1 + day}"),
            }
            for (name, row_count), num_days in zip(row_counts.items(), (6, 1, 2))
            for n in range(row_count)
            if n % num_days == day
        ]
        dataset.append(make_df(spark, HISTORY.schema, rows), ["category"])
    rows_before = collect_rows(dataset.read())
    unchanged_dirs = {f for f in dataset.folders() if f.endswith("=tidy")}

    report_cols = (
        "category",
        "loads",
        "files_before",
        "files_after",
        "largest_file_rows",
    )
    report_df = compaction.compact_and_report(
        VersionedDataset(spark, str(tmp_path)), 10
    ).select(*report_cols)
    expected = [
        ("scattered", 6, 6, 2, 10),
        ("oversized", 1, 1, 5, 10),
        ("tidy", 2, 2, 2, 1),
    ]
    assert_same_rows(report_df, expected)
    assert_same_rows(dataset.read(), rows_before)
    assert (
        unchanged_dirs < set(dataset.folders())
        and len(get_parquet_file_sizes(tmp_path)) == 9
    )
    assert compaction.compact(dataset, rows_per_file=10).number == 7


def test_compaction_leaves_one_partial_file_per_partition_with_edge_case_keys(
    spark, tmp_path, no_broadcast
):
    rows = [
        (n % 2, name, "same") for name in EDGE_CASE_CATEGORIES for n in range(2 * 7)
    ]
    dataset = VersionedDataset(spark, str(tmp_path / "my data"))
    df = make_df(spark, f"{SCHEMA}, `a.b` string", rows)
    dataset.publish(df, ["category", "amt"], "gzip")
    assert compaction.compact(dataset, rows_per_file=5).compression == "gzip"
    assert get_file_row_counts(dataset) == sorted(
        [2, 5] * 2 * len(EDGE_CASE_CATEGORIES)
    )
    assert_same_rows(dataset.read(), [row[::-1] for row in rows])


def test_empty_dataset_can_be_compacted_and_restored(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    dataset.publish(make_df(spark, SCHEMA, []), ["category"])
    assert compaction.compact(dataset).number == 1
    assert compaction.compact(dataset, force=True).number == 2
    assert dataset.scan(dataset.restore(1)).columns == ["amt", "category"]


def test_incremental_loads_resume_after_subprocess_compaction_and_restore(
    spark, tmp_path, rules, schema
):
    def make_deliveries(days):
        row = {"cc_num": "1", "amt": "5", "is_fraud": "0", "category": "fuel"}
        return make_df(
            spark, DELIVERIES.schema, [row | {"source_file": str(day)} for day in days]
        )

    loader = incremental.DeliveryDataset(spark, str(tmp_path))
    for day in range(3):
        loader.load(make_deliveries([day]), rules, schema)
    command = [
        sys.executable,
        "-m",
        "cardsift",
        "compact",
        "--dataset",
        loader.dataset.path,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout) == 4 and get_file_row_counts(loader.dataset) == [3]

    loader.load(make_deliveries(range(4)), rules, schema)
    assert get_file_row_counts(loader.dataset) == [1, 3]
    loader.dataset.restore(2)
    loader.load(make_deliveries([1, 3]), rules, schema)
    counts_df = loader.account().select("source_file", "rows_published")
    assert_same_rows(counts_df, [("0", 1), ("1", 1), ("3", 1)])
    (subprocess_write_dir,) = loader.dataset.expire()
    assert "_write=4-" in subprocess_write_dir and Path(subprocess_write_dir).exists()


def test_layers_upsert_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "MOST_LAYERS", 3)
    table = LayeredTable(spark, str(tmp_path), "category")
    rng = random.Random(0)
    keys = [None, *"abcde"]
    expected = [(n, rng.choice(keys)) for n in range(200)]
    table.start(make_df(spark, SCHEMA, expected), origin="test")
    with stop_before_commit("_versions/2"):
        table.replace(make_df(spark, SCHEMA, [(-1, "a")]))
    layer_history = []
    for batch_size in (2, 0, 3, 1, 100):
        updates = [(rng.randrange(9), rng.choice(keys[:3])) for _ in range(batch_size)]
        table.replace(make_df(spark, SCHEMA, updates))
        updated_keys = {key for _, key in updates} - {None}
        expected = [row for row in expected if row[1] not in updated_keys] + updates
        assert_same_rows(table.read(), expected)
        layer_history.append(table.dataset.notes()["layers"])
    assert (
        layer_history == [[2], [2], [2, 3], [], []]
        and table.dataset.notes()["origin"] == "test"
    )


def test_layer_compaction_commits_once_and_preserves_null_and_duplicate_keys(
    spark, tmp_path, no_broadcast
):
    table = LayeredTable(spark, str(tmp_path), "category")
    unchanged_rows = [(1, None), (2, ""), *[(3, "a")] * 9]
    table.start(make_df(spark, SCHEMA, [*unchanged_rows, (4, "b"), (4, "b"), (5, "c")]))
    table.replace(make_df(spark, SCHEMA, [(6, "c"), (7, "d")]))
    updates = [(8, None), (9, "b"), (9, "b"), (10, "d")]
    with pytest.raises(ConfigError, match="has the columns"):
        table.replace(make_df(spark, SCHEMA, updates).withColumn("category", lit(1)))
    table.replace(make_df(spark, SCHEMA, updates))
    assert [version.action for version in table.dataset.history()] == [
        "publish",
        "append",
        "publish",
    ]
    assert_same_rows(table.read(), [*unchanged_rows, (6, "c"), *updates])
