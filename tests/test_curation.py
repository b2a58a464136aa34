"""End-to-end tests for the curation job and CLI, from CSV files to reports, on synthetic data."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardsift import catalog, cli
from cardsift.config import ConfigError, shipped
from cardsift.config.settings import SECRET_ENV_VAR
from cardsift.layout import EXPORT_FIELDS, EVENT_TIME_COL
from cardsift.plans import curation
from cardsift.sources import datasets
from cardsift.sources.tables import HISTORY
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    mount_directory,
    get_sample_data_dir,
    session_setting,
    stop_before_commit,
    write_files,
)

DEFAULT_ROW = {
    "ssn": "900-00-0001",
    "cc_num": "0099000012345678",
    "acct_num": "1",
    "profile": "p",
    "trans_num": "t",
    "trans_date": "2024-07-01",
    "trans_time": "09:30:00",
    "category": "fuel",
    "amt": "10",
    "is_fraud": "0",
}


def export(*row_overrides: dict, header=EXPORT_FIELDS) -> str:
    lines = (
        "|".join((DEFAULT_ROW | row).get(name, "") for name in header)
        for row in row_overrides
    )
    return "\n".join(["|".join(header), *lines])


@pytest.fixture
def settings_file(tmp_path) -> str:
    files = {
        "monday.csv": export(
            *[{}] * 29, {"amt": "9000", "is_fraud": "1"}, {"cc_num": ""}
        ),
        "tuesday.csv": export(
            {"category": "007", "is_fraud": "1", "amt": "20", "trans_time": "24:00:00"},
            {"category": "", "is_fraud": "2"},
            {"is_fraud": "1", "amt": "15"},
            {"amt": "12,50"},
        ),
    }
    settings = {
        "raw_data_path": write_files(tmp_path / "landing", files),
        "optimized_data_path": str(tmp_path / "published"),
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return str(tmp_path / "settings.json")


def partitions(dataset_dir: Path) -> set[str]:
    """Return partition paths across all versions, without the two segments identifying the write."""
    return {
        "/".join(file.relative_to(dataset_dir).parts[2:-1])
        for file in dataset_dir.rglob("*.parquet")
    }


def get_compression_codecs(dataset_dir: Path) -> set[str]:
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in dataset_dir.rglob("*.parquet")
    }


def capture_cli_rows(capsys, *args: str) -> list[tuple]:
    assert cli.main(args) == 0
    return [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ]


def test_curation_partitions_output_by_category(spark, settings_file, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        published_df = curation.run(spark, settings_file)
    assert "Dropped 2 of 35 rows" in caplog.text
    assert partitions(tmp_path / "published") == {
        "category=fuel",
        "category=007",
        "category=desconhecido",
    }
    assert get_compression_codecs(tmp_path / "published") == {"SNAPPY"}
    assert len(published_df.columns) == 26 and not {"acct_num", "profile"} & set(
        published_df.columns
    )
    row = published_df.filter("category = '007'").first()
    assert (row.cc_num, row.merchant, row.state, row.lat) == (
        DEFAULT_ROW["cc_num"],
        "Desconhecido",
        "Não informado",
        0,
    )
    assert (row.hour_of_day, row.day_of_week, row.transaction_period) == (
        None,
        "Unknown",
        "Noite",
    )


def test_cli_curates_and_reports(spark, settings_file, capsys):
    settings_args = ("--settings", settings_file)
    assert cli.main(["report", "summary", *settings_args]) == 2
    assert "No data is published" in capsys.readouterr().err
    assert capture_cli_rows(capsys, "curate", *settings_args) == []
    assert capture_cli_rows(capsys, "report", "summary", *settings_args) == [
        (32, 2, 6.25, 10.47, 17.5)
    ]
    assert capture_cli_rows(capsys, "report", "by-category", *settings_args) == [
        ("007", 1, 100.0),
        ("fuel", 1, 3.33),
        ("desconhecido", 0, 0.0),
    ]
    assert capture_cli_rows(capsys, "report", "by-period", *settings_args) == [
        ("Manhã", 1, 3.23),
        ("Noite", 1, 100.0),
    ]
    assert [row[:3] for row in capture_cli_rows(capsys, "audit", *settings_args)] == [
        ("monday.csv", True, 31),
        ("tuesday.csv", True, 4),
    ]


def test_cli_runs_quality_checks_on_landing_directory(spark, settings_file, capsys):
    def run_check(name: str) -> list[tuple]:
        return capture_cli_rows(capsys, "check", name, "--settings", settings_file)

    assert {("cc_num", 1), ("amt", 1), ("is_fraud", 0)} <= set(run_check("nulls"))
    assert {("amt", "double", 35, 1), (EVENT_TIME_COL, "timestamp", 35, 1)} <= set(
        run_check("types")
    )
    assert ("category", 1, 0, 2, 4, "fuel", 33) in run_check("profile")
    assert run_check("cleaning")[0][:4] == (35, 2, 1, 32)


def test_cli_screen_applies_custom_rules(spark, settings_file, tmp_path, capsys):
    rules = {"validation": {"fraud_detection": {"high_value_threshold": 15}}}
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    command = ("screen", str(tmp_path / "screened"), "--settings", settings_file)
    assert capture_cli_rows(capsys, *command) == [(5, 0, 0, 0)]
    assert capture_cli_rows(
        capsys, *command, "--rules", str(tmp_path / "rules.json")
    ) == [(35, 2)]
    assert (
        cli.main(["screen", str(tmp_path / "published"), "--settings", settings_file])
        == 2
    )


def test_rerun_fully_replaces_previous_output(spark, settings_file, tmp_path):
    curation.run(spark, settings_file)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        published_df = curation.run(spark, settings_file, shipped("rules_strict"))
    assert {row.category for row in published_df.collect()} == {"fuel", "007"}
    assert datasets.VersionedDataset(spark, str(tmp_path / "published")).expire() == []
    assert partitions(tmp_path / "published") == {"category=fuel", "category=007"}
    assert published_df.count() == 31


def test_uncommitted_output_is_unreadable_and_replaced_on_rerun(
    spark, settings_file, tmp_path
):
    with stop_before_commit("published"):
        curation.run(spark, settings_file)
    with pytest.raises(datasets.NotPublishedError):
        datasets.read_dataset(spark, str(tmp_path / "published"))
    assert curation.run(spark, settings_file).count() == 32


def test_invalid_input_preserves_published_data(spark, settings_file, tmp_path):
    curation.run(spark, settings_file)
    write_files(
        tmp_path / "landing",
        {"monday.csv": export({"zip": "n/a"}), "tuesday.csv": export()},
    )
    with pytest.raises(PySparkException, match="zip"):
        curation.run(spark, settings_file, strict_types=True)
    with pytest.raises(ConfigError, match="branch"):
        curation.run(spark, settings_file, partition_keys=["branch"])
    assert datasets.read_dataset(spark, str(tmp_path / "published")).count() == 32


@pytest.mark.parametrize(
    "header",
    [
        EXPORT_FIELDS[::-1],
        EXPORT_FIELDS[:-1],
        [{"first": "last", "last": "first"}.get(name, name) for name in EXPORT_FIELDS],
    ],
    ids=["reversed", "shorter", "differs only where the first pass does not look"],
)
def test_header_mismatch_suggests_mixed_headers_and_preserves_data(
    spark, settings_file, tmp_path, capsys, header
):
    curation.run(spark, settings_file)
    write_files(tmp_path / "landing", {"wednesday.csv": export({}, header=header)})
    assert cli.main(["curate", "--settings", settings_file]) == 2
    assert "mixed_headers" in capsys.readouterr().err
    assert datasets.read_dataset(spark, str(tmp_path / "published")).count() == 32


def test_extra_trailing_column_does_not_shift_values(spark, settings_file, tmp_path):
    wide_csv = export(
        {"category": "longer", "terminal": "7"}, header=(*EXPORT_FIELDS, "terminal")
    )
    write_files(tmp_path / "landing", {"wednesday.csv": wide_csv})
    published_df = curation.run(spark, settings_file).filter("category = 'longer'")
    assert_same_rows(published_df.select("amt", "merch_long"), [(10.0, 0.0)])


def test_settings_control_partitioning_codec_filter_and_output_uri(
    spark, settings_file, tmp_path
):
    published_df = curation.run(
        spark,
        settings_file,
        optimized_data_path=(tmp_path / "other").as_uri(),
        partition_keys=["transaction_period", "is_fraud"],
        compression="gzip",
        use_z_score_filter=False,
    )
    assert "transaction_period=Manhã/is_fraud=1" in partitions(tmp_path / "other")
    assert get_compression_codecs(tmp_path / "other") == {"GZIP"}
    assert_same_rows(
        published_df.groupBy("is_fraud").count(), [(0, 29), (1, 3), (2, 1)]
    )


def test_mixed_headers(spark, settings_file, tmp_path):
    narrow_csv = export(
        {"category": "narrow"},
        header=["terminal", "is_fraud", "category", "amt", "cc_num"],
    )
    write_files(tmp_path / "landing", {"wednesday.csv": narrow_csv})
    published_df = curation.run(spark, settings_file, mixed_headers=True)
    assert published_df.count() == 33 and len(published_df.columns) == 26
    assert_same_rows(
        published_df.filter("category = 'narrow'").select("amt", "day_of_week"),
        [(10.0, "Unknown")],
    )


@pytest.mark.parametrize("mixed_headers", [False, True])
def test_cli_supports_storage_accessible_only_through_spark_session(
    spark, settings_file, tmp_path, capsys, mixed_headers
):
    bucket = mount_directory(spark, tmp_path)
    header = EXPORT_FIELDS[:: -1 if mixed_headers else 1]
    settings = {
        "raw_data_path": f"{bucket}/landing",
        "optimized_data_path": f"{bucket}/published",
        "mixed_headers": mixed_headers,
    }
    late_csv = export({"category": "late"}, header=header)
    write_files(
        tmp_path, {"remote.json": json.dumps(settings), "landing/_late.csv": late_csv}
    )
    settings_args = ("--settings", f"{bucket}/remote.json")
    assert capture_cli_rows(capsys, "curate", *settings_args) == []
    assert ("late", 0, 0.0) in capture_cli_rows(
        capsys, "report", "by-category", *settings_args
    )
    assert capture_cli_rows(capsys, "audit", *settings_args)[0][:3] == (
        "_late.csv",
        True,
        1,
    )
    assert (
        cli.main(["compact", "--force", *settings_args])
        == cli.main(["restore", "1", *settings_args])
        == 0
    )
    dataset = datasets.VersionedDataset(spark, str(tmp_path / "published"))
    assert [dataset.read(version).count() for version in dataset.numbers()] == [33] * 3


def test_cli_rolls_back_bad_version(spark, settings_file, tmp_path, capsys):
    def run_cli(*args: str) -> list[str]:
        assert cli.main([*args, *settings_args]) == 0
        return capsys.readouterr().out.splitlines()

    settings_args = ("--settings", settings_file)
    run_cli("curate")
    run_cli("curate", "--rules", str(shipped("rules_strict")))
    comparison = capture_cli_rows(capsys, "versions", "1", "2", *settings_args)
    assert [row[:2] for row in comparison if row[1] == "desconhecido"] == [
        (1, "desconhecido")
    ]
    assert run_cli("restore", "1") == run_cli("compact") == ["3"]
    assert [
        (*row[:3], row[-1])
        for row in capture_cli_rows(capsys, "versions", *settings_args)
    ] == [
        (1, "publish", None, False),
        (2, "publish", None, False),
        (3, "restore", 1, True),
    ]
    assert capture_cli_rows(capsys, "report", "summary", *settings_args)[0][0] == 32
    assert (
        capture_cli_rows(capsys, "report", "summary", "--version", "2", *settings_args)[
            0
        ][0]
        == 31
    )
    assert (
        run_cli("folders") == run_cli("folders", "--version", "1")
        and run_cli("superseded") == []
    )
    (superseded_dir,) = run_cli("superseded", "--keep", "1")
    assert all(
        folder.startswith(superseded_dir)
        for folder in run_cli("folders", "--version", "2")
    )

    run_cli("export", str(tmp_path / "plain"))
    assert pq.read_table(tmp_path / "plain").num_rows == 32
    assert cli.main(["export", str(tmp_path / "plain"), *settings_args]) == 2
    assert cli.main(["restore", "9", *settings_args]) == 2


def test_curation_accepts_draft_schema(spark, settings_file, tmp_path, capsys):
    findings = capture_cli_rows(
        capsys, "draft", str(tmp_path), "--settings", settings_file
    )
    assert ("amt", "int", None, True, 35, 0, 1) in findings
    published_df = curation.run(
        spark, settings_file, schema_file=tmp_path / "schema_draft.toml"
    )
    assert_same_rows(published_df.groupBy("hour_of_day").count(), [(9, 31), (None, 1)])


def test_curation_refuses_to_overwrite_input(spark, settings_file, tmp_path):
    with pytest.raises(ConfigError, match="would erase"):
        curation.run(spark, settings_file, optimized_data_path=tmp_path.as_uri())


@pytest.mark.parametrize("target", ["papers", "papers/thesis.txt"])
def test_curation_refuses_to_overwrite_non_dataset_paths(
    spark, settings_file, tmp_path, target
):
    write_files(tmp_path, {"papers/thesis.txt": "the only copy"})
    with pytest.raises(ConfigError, match="something other than a dataset"):
        curation.run(spark, settings_file, optimized_data_path=str(tmp_path / target))
    assert (tmp_path / "papers/thesis.txt").read_text() == "the only copy"


def test_masking_requires_secret_and_removes_pii(
    spark, settings_file, tmp_path, monkeypatch
):
    curation.run(spark, settings_file)
    command = ["mask", str(tmp_path / "masked"), "--settings", settings_file]
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    assert cli.main(command) == 2
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up")
    assert cli.main(command) == 0
    masked_df = datasets.read_dataset(spark, str(tmp_path / "masked"))
    assert masked_df.first().card_last4 == "5678"
    assert not {"ssn", "cc_num", "dob"} & set(masked_df.columns)


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in catalog.discover_queries() if f"| `{name}`" not in readme
    ] == []


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(name in listing for name in catalog.discover_queries())
    data_dir = get_sample_data_dir("sf0.001")
    output = str(tmp_path / "result")
    assert cli.main(["run", "null_violations", data_dir, "--output", output]) == 0
    assert datasets.read_dataset(spark, output).count() == 6
    assert cli.main(["run", "no_such_query", data_dir]) == 2
    assert cli.main(["run", "null_violations", str(tmp_path / "nowhere")]) == 2
    assert cli.main(["run", "null_violations", data_dir, "--job-dir", output]) == 2


@pytest.mark.parametrize(
    "output", ["", "txn_history.parquet", "txn_history.parquet/result"]
)
def test_query_output_never_overwrites_source_table(spark, tmp_path, output):
    add_parquet_file(HISTORY, tmp_path, [])
    paths_before = set(tmp_path.rglob("*"))
    command = [
        "run",
        "card_profiles",
        str(tmp_path),
        "--output",
        str(tmp_path / output),
    ]
    assert cli.main(command) == 2
    assert set(tmp_path.rglob("*")) == paths_before
