"""Tests for row-level diffs between dataset versions."""

import json
import random
from collections import Counter

import pytest

from cardsift import cli
from cardsift.config import ConfigError
from cardsift.plans import versions
from cardsift.sources.datasets import VersionedDataset, read_dataset
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

SCHEMA = "amt int, category string"
INITIAL_ROWS = [(1, "a"), (1, "a"), (None, "007"), (2, None)]


@pytest.fixture
def dataset(spark, tmp_path) -> VersionedDataset:
    published = VersionedDataset(spark, str(tmp_path / "published"))
    published.publish(make_df(spark, SCHEMA, INITIAL_ROWS), ["category"])
    return published


def test_diff_counts_duplicates_and_nulls_regardless_of_partitioning(spark, dataset):
    rng = random.Random(0)
    old_rows, new_rows = (
        [
            (rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "007"]))
            for _ in range(30)
        ]
        for _ in range(2)
    )
    dataset.publish(make_df(spark, SCHEMA, old_rows), ["amt"])
    dataset.publish(make_df(spark, SCHEMA, new_rows), ["category"])
    count_deltas = Counter(new_rows)
    count_deltas.subtract(old_rows)
    diff_df = versions.diff_versions(dataset, 2)
    assert get_executed_plan(diff_df).count("Exchange") == 1
    assert_same_rows(
        diff_df, [(*row, delta) for row, delta in count_deltas.items() if delta]
    )


def test_diff_reads_only_changed_files(spark, dataset):
    dataset.append(make_df(spark, SCHEMA, [(1, "a")]), ["category"])
    append_diff = versions.diff_versions(dataset, 1)
    assert (
        collect_rows(append_diff) == [(1, "a", 1)]
        and len(append_diff.inputFiles()) == 1
    )
    dataset.restore(1)
    assert collect_rows(versions.diff_versions(dataset, 2)) == [(1, "a", -1)]
    restore_diff = versions.diff_versions(dataset, 1)
    assert (
        collect_rows(versions.count_changes(restore_diff)) == [(0, 0)]
        and not restore_diff.inputFiles()
    )


def test_diff_handles_schema_evolution(spark, dataset):
    rows = [("1", "a", None), ("1", "a", "new"), ("x", "007", None), ("2", None, None)]
    dataset.publish(make_df(spark, "amt string, category string, `a.b` string", rows))
    removed = [("1", "a", None, -1), (None, "007", None, -1)]
    expected = [*removed, ("1", "a", "new", 1), ("x", "007", None, 1)]
    assert_same_rows(versions.diff_versions(dataset, 1, 2), expected)
    assert_same_rows(
        versions.diff_versions(dataset, 2, 1), [(*r[:3], -r[3]) for r in expected]
    )
    dataset.publish(make_df(spark, "net_copies int", []))
    with pytest.raises(ConfigError, match="of its own"):
        versions.diff_versions(dataset, 1)


def test_diff_command_prints_counts_and_writes_changes(
    spark, dataset, tmp_path, capsys
):
    dataset.publish(make_df(spark, SCHEMA, [(2, None), (3, "c")]), ["category"])
    command = ["diff", "1", "--dataset", dataset.path]
    output_path = str(tmp_path / "changes")
    assert cli.main([*command, "--output", output_path]) == 0
    assert json.loads(capsys.readouterr().out) == {"rows_added": 1, "rows_removed": 3}
    assert_same_rows(
        read_dataset(spark, output_path), [(1, "a", -2), (None, "007", -1), (3, "c", 1)]
    )
    assert cli.main([*command, "--output", dataset.path]) == 2
    assert cli.main(["diff", "9", "--dataset", dataset.path]) == 2
    assert dataset.numbers() == [1, 2]
