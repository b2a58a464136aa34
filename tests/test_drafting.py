"""Tests for inferring a draft schema from string columns. Malformed values are synthetic."""

import pytest

from cardsift.config import Field, Schema, load_schema
from cardsift.functions.parsing import DATE_FORMAT, TIME_FORMAT
from cardsift.quality import drafting
from tests.support import assert_same_rows, make_df, mount_directory, write_files

# Ten values per column and the expected type, format, nullability and present/missing/invalid counts.
CASES = {
    "nine_of_ten": ([" 007"] * 9 + ["1.5"], ("int", None, True, 10, 0, 1)),
    "eight_of_ten": (
        ["7"] * 8 + ["1.5", "2147483648"],
        ("double", None, False, 10, 0, 0),
    ),
    "mostly_junk": (["7"] * 8 + ["NaN", "12,50"], ("string", None, False, 10, 0, 0)),
    "identifier": ([" 00000000001 "] * 10, ("string", None, False, 10, 0, 0)),
    "signed": (["-00000000001"] * 8 + ["", None], ("int", None, True, 8, 2, 0)),
    "time": (
        ["2024-02-29 23:59:59"] * 9 + ["2024-01-01 24:00:00"],
        ("timestamp", TIME_FORMAT, True, 10, 0, 1),
    ),
    "amt": (
        ["2024-02-29"] * 9 + ["2023-02-29"],
        ("string", DATE_FORMAT, True, 10, 0, 1),
    ),
    "value": ([None, ""] * 5, ("string", None, True, 0, 10, 0)),
    'a.b "é"': ([" "] * 10, ("string", None, False, 10, 0, 0)),
}


def test_infers_first_format_matching_90_percent_of_values(spark, tmp_path):
    ddl = ", ".join(f"`{name}` string" for name in CASES)
    df = make_df(spark, ddl, zip(*(values for values, _ in CASES.values())))
    path, findings = drafting.draft_schema(
        df, mount_directory(spark, tmp_path), "theirs"
    )
    assert_same_rows(
        findings, [(name, *expected) for name, (_, expected) in CASES.items()]
    )
    fields = (
        Field(name, expected[0], expected[2], expected[1])
        for name, (_, expected) in CASES.items()
    )
    assert (
        load_schema(path)
        == load_schema(tmp_path / "theirs.toml")
        == Schema(tuple(fields))
    )


def test_does_not_overwrite_existing_schema_files(spark, tmp_path):
    output_dir = write_files(tmp_path, {"schema.toml": "edited by hand"})
    df = make_df(spark, "a string", [("1",)])
    paths = {drafting.draft_schema(df, output_dir, "schema")[0] for _ in range(2)}
    assert paths == {f"{output_dir}/schema-2.toml"}
    assert (tmp_path / "schema.toml").read_text() == "edited by hand"


def test_raises_when_written_schema_does_not_match_inferred_types(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        drafting, "schema_text", lambda _: 'fields = [{name = "a", type = "int"}]'
    )
    with pytest.raises(drafting.DraftValidationError):
        drafting.draft_schema(
            make_df(spark, "a string", [("1.5",)]), str(tmp_path), "schema"
        )
