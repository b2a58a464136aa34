"""Tests for dataset I/O, batch storage and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from cardsift.config import ConfigError
from cardsift.sources import datasets, storage, workspace
from cardsift.sources.batches import BatchDirectory, KeyedTable
from tests.support import assert_same_rows, make_df, stop_before_commit

SCHEMA = "amt int, category string"


@pytest.mark.parametrize(
    "categories",
    [
        ["007"],
        ["2024-01-01"],
        [
            "food/drink",
            "fee=late",
            "fuel ",
            "fuel",
            "Fuel",
            "%41",
            "_x",
            "..",
            "null",
            "é",
        ],
        [],
    ],
    ids=["digits", "date", "special characters", "no rows"],
)
def test_partition_values_round_trip(spark, tmp_path, categories):
    rows = list(enumerate(categories))
    stored_df = datasets.overwrite_and_read(
        make_df(spark, SCHEMA, rows), str(tmp_path), ["category"]
    )
    assert stored_df.dtypes == [("amt", "int"), ("category", "string")]
    assert_same_rows(stored_df, rows)


def test_external_dataset_partition_values_are_read_as_strings(spark, tmp_path):
    df = make_df(spark, SCHEMA, [(1, "007")])
    df.write.partitionBy("category").parquet(str(tmp_path / "theirs"))
    assert_same_rows(
        datasets.read_dataset(spark, str(tmp_path / "theirs")), [(1, "007")]
    )


def test_uncommitted_batches_are_ignored(spark, tmp_path):
    batches = BatchDirectory(spark, str(tmp_path / "batch=7" / "table"))
    with pytest.raises(datasets.NotPublishedError):
        batches.latest()
    for batch_id in (0, 9, 10):
        batches.write(
            batch_id, make_df(spark, SCHEMA, [(batch_id, "007")]), ["category"]
        )
    with stop_before_commit("batch=11"):
        batches.write(11, make_df(spark, SCHEMA, [(-1, "lost")]), ["category"])
    assert batches.numbers() == [0, 9, 10] and batches.next_number() == 11
    assert_same_rows(batches.latest(), [(10, "007")])
    batches.write(11, make_df(spark, SCHEMA, [(11, "x")]), ["category"])
    assert_same_rows(
        batches.read().drop("batch"), [(0, "007"), (9, "007"), (10, "007"), (11, "x")]
    )


def test_keyed_table_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["category"], snapshot_every=3)
    changes = [
        {"a": 1, "b": 1, None: 1},
        {"a": None},
        {},
        {"c": 4},
        {"b": 5, None: 5},
        {"a": 6},
        {"c": 7},
    ]
    expected = {}
    for batch_id, change in enumerate(changes):
        table.upsert(
            batch_id,
            make_df(spark, SCHEMA, [(amt, key) for key, amt in change.items()]),
        )
        expected |= change
        assert_same_rows(table.read(), [(amt, key) for key, amt in expected.items()])
    assert BatchDirectory(spark, str(tmp_path / "snapshots")).numbers() == [2, 5]


def test_overlap_check_compares_normalized_path_components(spark, tmp_path):
    storage.check_no_overlap(spark, f"{tmp_path}/data-raw", f"{tmp_path}/data")
    with pytest.raises(ConfigError):
        storage.check_no_overlap(
            spark, f"{tmp_path}/data/", f"file:{tmp_path}/x/../data"
        )


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, workspace.get_checkpoint_dir(spark))
    assert workspace.new_temp_path(spark, "x").startswith(checkpoint_dir)
    assert workspace.new_temp_path(spark, "x") != workspace.new_temp_path(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
