"""Tests for the landing directory readers. All malformed lines are synthetic."""

import csv
import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.conform import cast_to_schema
from cardsift.quality.deliveries import audit_files
from cardsift.sources import landing
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_setting,
    write_files,
)

NON_DELIVERY_FILES = {
    "notes.txt": "a|b\nno|no",
    "upper.CSV": "a|b\nno|no",
    "partial.csv.tmp": "a|b\nno|no",
    "archive/old.csv": "a|b\nno|no",
    "year=2023/old.csv": "a|b\nno|no",
}


def test_reads_only_delivery_files_as_strings(spark, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {"x.csv": "a|b\n007|\n1", "y.csv": "a|b\n1|2|3\n\n", **NON_DELIVERY_FILES},
    )
    assert_same_rows(
        landing.read_csv_directory(spark, landing_dir),
        [("007", None), ("1", None), ("1", "2")],
    )


def test_accepts_single_file_path(spark, tmp_path):
    landing_dir = write_files(tmp_path, {"x.csv": "a\n1", "y.csv": "a\n2"})
    assert_same_rows(
        landing.read_csv_directory(spark, f"{landing_dir}/y.csv"), [("2",)]
    )


def test_reordered_header_raises_instead_of_swapping_values(spark, tmp_path):
    landing_dir = write_files(tmp_path, {"x.csv": "a|b\n1|2", "y.csv": "b|a\n2|1"})
    with pytest.raises(Py4JJavaError, match="header"):
        landing.read_csv_directory(spark, landing_dir).collect()


@pytest.mark.parametrize(
    "files", [NON_DELIVERY_FILES, {}], ids=["other files", "no folder"]
)
def test_directory_without_deliveries_raises(spark, tmp_path, files):
    landing_dir = write_files(tmp_path / "landing", files)
    with pytest.raises(landing.NoDeliveriesError, match="has no .csv file"):
        landing.read_csv_directory(spark, landing_dir)
    with pytest.raises(landing.NoDeliveriesError):
        landing.read_by_header(spark, landing_dir, ["a"])


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    files = {
        "x.csv": 'a|b\n1|2\n   \nshort\n1|2|surplus\na|b\n"p|q"|"say \\"hi\\" \\\\ there"\n |""',
        "y 50%+é.csv": '\ufeffother|"b"|A\r\nz|2|upper\r\n',
        "header_only.csv": "a|b",
        "empty.csv": "",
        "folder.csv/inside.csv": "a|b\nno|no",
    }
    df = landing.read_by_header(
        spark,
        write_files(tmp_path / "my landing", files | NON_DELIVERY_FILES),
        ["a", "b"],
    )
    expected = [
        ("1", "2"),
        ("short", None),
        ("1", "2"),
        ("a", "b"),
        ("p|q", 'say "hi" \\\\ there'),
        (" ", None),
    ]
    assert_same_rows(
        df, [("x.csv", *row) for row in expected] + [("y 50%+é.csv", None, "2")]
    )


def test_reader_matches_audit_for_hidden_files_tabs_and_blank_header(spark, tmp_path):
    visible_files = {"tab.csv": "a|b\n\t\n \n1|2", "blank_first.csv": "\na|b\n1|2"}
    landing_dir = write_files(
        tmp_path, visible_files | {"_late.csv": "b|a\r\n4|3", ".x.csv": "a\n\n5"}
    )
    df = landing.read_by_header(spark, landing_dir, ["a", "b"])
    expected = [
        ("tab.csv", "\t", None),
        ("tab.csv", "1", "2"),
        *[("blank_first.csv", None, None)] * 2,
    ]
    assert_same_rows(df, [*expected, ("_late.csv", "3", "4"), (".x.csv", "5", None)])
    audit_df = audit_files(landing.read_lines(spark, landing_dir)).select(
        "file_name", "data_lines"
    )
    assert_same_rows(audit_df, collect_rows(df.groupBy("file_name").count()))


@pytest.mark.parametrize(
    "name", ["_x.csv", ".x.csv", "_a=b 50%+é[1].csv", "_metadata.csv"]
)
def test_both_readers_split_hidden_file_across_partitions(spark, tmp_path, name):
    expected = [(str(n), str(-n)) for n in range(3000)]
    landing_dir = write_files(
        tmp_path, {name: "\n".join(map("|".join, [("a", "b"), *expected]))}
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        by_header_df = landing.read_by_header(spark, landing_dir, ["a", "b"])
        for df in (landing.read_csv_directory(spark, landing_dir), by_header_df):
            actual = collect_rows(df.select("a", "b", spark_partition_id()))
            assert_same_rows([row[:2] for row in actual], expected)
            assert len({row[2] for row in actual}) > 5
    assert by_header_df.first().file_name == name
    assert [file.name for file in tmp_path.iterdir()] == [name]


def test_hidden_and_visible_files_require_matching_headers(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"x.csv": "a|b\n1|2", "_y.csv": "a|b\n3|4", "_SUCCESS": "no"}
    )
    assert_same_rows(
        landing.read_csv_directory(spark, landing_dir), [("1", "2"), ("3", "4")]
    )
    assert_same_rows(
        landing.read_csv_directory(spark, f"{landing_dir}/_y.csv"), [("3", "4")]
    )
    write_files(tmp_path, {".z.csv": "b|a\n6|5"})
    with pytest.raises(Py4JJavaError, match="header"):
        landing.read_csv_directory(spark, landing_dir).collect()


def test_treats_glob_characters_literally_and_skips_subdirectories(spark, tmp_path):
    files = {"x[1].csv": "a\n1", "{p,q}*.csv": "a\n2", "inner.csv/x.csv": "a\nno"}
    landing_dir = write_files(tmp_path, files)
    assert_same_rows(landing.read_csv_directory(spark, landing_dir), [("1",), ("2",)])
    by_header_df = landing.read_by_header(spark, landing_dir, ["a"])
    assert_same_rows(by_header_df, [("x[1].csv", "1"), ("{p,q}*.csv", "2")])
    single_file_df = landing.read_by_header(spark, f"{landing_dir}/x[1].csv", ["a"])
    assert_same_rows(single_file_df, [("x[1].csv", "1")])


def test_random_headers_and_lines_match_python_csv_reader(spark, tmp_path):
    rng, columns = random.Random(0), ["a", "b", "c.d"]
    choices = [
        "a|b",
        "b|a",
        '"c.d"|x|a',
        "x|y",
        "1|2",
        "3",
        "a",
        "",
        " ",
        "\t",
        "|",
        '"p|q"|4|5',
    ]
    files = {
        f"{n}.csv": rng.choices(choices, k=rng.choice([1, 5, 400])) for n in range(60)
    }
    expected = []
    for name, lines in files.items():
        header, *rows = csv.reader(lines, delimiter="|")
        records = (
            dict(zip(header, row))
            for row, line in zip(rows, lines[1:])
            if line.strip(" ")
        )
        expected += [
            (name, *(row.get(column) or None for column in columns)) for row in records
        ]
    landing_dir = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "512"):
        result_df = landing.read_by_header(spark, landing_dir, columns)
        assert_same_rows(result_df, expected)
    # The result must not change when the file splits differ from those used to read the headers.
    assert_same_rows(result_df, expected)


def test_read_by_header_scans_once_without_shuffle_or_python_udfs(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"x.csv": "a|b\n1|2\na|b", "_y.csv": "b|a\n3|4"}
    )
    plan = get_executed_plan(landing.read_by_header(spark, landing_dir, ["a", "b"]))
    assert plan.count("FileScan text") == 1 and "hashpartitioning" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_keeps_many_repeated_header_lines_as_data(spark, tmp_path):
    landing_dir = write_files(tmp_path, {"x.csv": "a\n" * 140_000})
    assert (
        landing.read_by_header(spark, landing_dir, ["a"]).filter("a = 'a'").count()
        == 139_999
    )


def test_reads_and_audits_large_file_across_partitions(spark, tmp_path, no_broadcast):
    body = "".join(f"{n}|{-n}\n" for n in range(3000))
    landing_dir = write_files(
        tmp_path, {"long.csv": "b|a\n" + body, "short.csv": "a|b\nx|y"}
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = landing.read_by_header(spark, landing_dir, ["a", "b"]).drop("file_name")
        assert_same_rows(df, [(str(-n), str(n)) for n in range(3000)] + [("x", "y")])
        audit_df = audit_files(landing.read_lines(spark, landing_dir), ["a", "b"])
        assert_same_rows(
            audit_df,
            [
                ("long.csv", True, 3000, 0, 0, "", ""),
                ("short.csv", True, 1, 0, 0, "", ""),
            ],
        )


def test_header_determines_event_time_source_columns(spark, tmp_path, schema):
    timestamp = "2020-01-01 00:00:00"
    files = {
        "parts.csv": (
            f"zip|trans_date|trans_time|{EVENT_TIME_COL}\n1|2024-01-02|03:04:05|{timestamp}\n2||03:04:05|{timestamp}"
        ),
        "ready.csv": f"zip|trans_date|{EVENT_TIME_COL}\n3|2024-01-02|{timestamp}",
    }
    df = landing.read_mixed_deliveries(
        spark, write_files(tmp_path, files), ["zip", EVENT_TIME_COL]
    )
    assert_same_rows(
        cast_to_schema(df, schema),
        [(1, datetime(2024, 1, 2, 3, 4, 5)), (2, None), (3, datetime(2020, 1, 1))],
    )


def test_supports_custom_delimiter(spark, tmp_path):
    landing_dir = write_files(tmp_path, {"x.csv": "b;a\n1|2;3"})
    assert_same_rows(
        landing.read_by_header(spark, landing_dir, ["a", "b"], {"sep": ";"}),
        [("x.csv", "3", "1|2")],
    )


def test_audit_lists_files_recursively(spark, tmp_path):
    files = {
        "x.csv": 'b|z|z|"c|d"\n1|2|3|"4|5"\n1\n\n1|2|3|4|5',
        "archive/old.csv": "a|b",
    }
    audit_df = audit_files(
        landing.read_lines(spark, write_files(tmp_path, files)), ["b", "a"]
    )
    assert_same_rows(
        audit_df,
        [
            ("x.csv", True, 3, 1, 1, "a", "c|d,z"),
            ("archive/old.csv", False, *[None] * 5),
        ],
    )
