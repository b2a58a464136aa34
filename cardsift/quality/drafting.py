"""Infer a draft schema file for a new dataset from raw, possibly dirty, string data.

Spark's built-in inference falls back to string on a single bad value and treats card numbers as
numeric. This module picks a format if most values match it and counts the mismatches. Column names
do not affect inference.
"""

import json
import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, struct, when

from cardsift.config import Field, Schema, load_schema
from cardsift.functions.parsing import (
    DATE_FORMAT,
    TIME_FORMAT,
    column,
    empty_as_null,
    parse_as,
)
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.shapes import labels, create_local_df
from cardsift.sources import storage

log = logging.getLogger(__name__)

MIN_MATCH_PERCENT = 90

# Candidate formats in priority order, each mapped to the (type, format) declared in the schema.
FORMATS = {
    "int": ("int", None),
    "double": ("double", None),
    "timestamp": ("timestamp", TIME_FORMAT),
    "date": ("string", DATE_FORMAT),
}

# Values of 11 or more digits are identifiers, such as card or account numbers, not quantities.
_IDENTIFIER_PATTERN = r"\A *+[0-9]{11,}+ *+\z"

_INFERRED_FIELDS_SCHEMA = (
    "column_name string, inferred_type string, time_format string, nullable boolean, "
    "present bigint, missing bigint, misfits bigint"
)


class DraftValidationError(RuntimeError):
    """Raised when casting to a draft schema yields unexpected types or null counts."""


def draft_schema(raw_df: DataFrame, folder: str, name: str) -> tuple[str, DataFrame]:
    """Write a draft schema for `raw_df` to `folder`; return its path and the `infer_fields` result.

    The file is reloaded and validated against the data. Existing files are never overwritten: a
    draft that differs from an earlier one with the same name gets a numeric suffix.
    """
    spark = raw_df.sparkSession
    by_name = {row.column_name: row for row in infer_fields(raw_df).collect()}
    inferred = [by_name[column_name] for column_name in raw_df.columns]
    fields = (
        Field(f.column_name, f.inferred_type, f.nullable, f.time_format)
        for f in inferred
    )
    path = _write_new_file(spark, folder, name, schema_text(Schema(tuple(fields))))
    nulls = {
        f.column_name: f.missing + f.misfits * (f.inferred_type != "string")
        for f in inferred
    }
    _validate_draft(raw_df, load_schema(storage.qualify_path(spark, path)), nulls)
    log.info("Drafted the schema of %s as %s", name, path)
    return path, create_local_df(spark, inferred, _INFERRED_FIELDS_SCHEMA)


def infer_fields(
    raw_df: DataFrame, min_match_percent: int = MIN_MATCH_PERCENT
) -> DataFrame:
    """Pick the first format that enough values match in each string column, and count mismatches.

    Null and empty values count as `missing`. A column with no other values is inferred as string.
    """
    value = empty_as_null(col("value"))
    present = col("present")
    non_id_value = when(~value.rlike(_IDENTIFIER_PATTERN), value)
    counts_df = (
        raw_df.unpivot(
            [], [column(name) for name in raw_df.columns], "column_name", "value"
        )
        .select(
            "column_name",
            value.isNull().alias("is_missing"),
            non_id_value.alias("measure"),
        )
        .unionByName(labels(raw_df.sparkSession, "column_name", raw_df.columns), True)
        .groupBy("column_name")
        .agg(
            count_if(~col("is_missing")).alias("present"),
            count_if("is_missing").alias("missing"),
            *(F.count(parse_as(col("measure"), kind)).alias(kind) for kind in FORMATS),
        )
    )
    candidates = (
        when(
            (present > 0) & (col(kind) * 100 >= present * min_match_percent),
            _format_candidate(*type_and_format, misfits=present - col(kind)),
        )
        for kind, type_and_format in FORMATS.items()
    )
    selected = coalesce(
        *candidates, _format_candidate("string", None, misfits=lit(0).cast("bigint"))
    )
    return counts_df.select(
        "column_name",
        selected["type"].alias("inferred_type"),
        selected["format"].alias("time_format"),
        (col("missing") + selected["misfits"] > 0).alias("nullable"),
        "present",
        "missing",
        selected["misfits"].alias("misfits"),
    )


def schema_text(schema: Schema) -> str:
    """Serialize a schema to TOML."""
    lines = ["# Drafted from the data. Check it before you rely on it.", "fields = ["]
    for field in schema.fields:
        entries = (
            f"{key} = {_to_toml_value(v)}"
            for key, v in vars(field).items()
            if v is not None
        )
        lines.append(f"    {{ {', '.join(entries)} }},")
    return "\n".join([*lines, "]", ""])


def _to_toml_value(value: str | bool) -> str:
    return json.dumps(value, ensure_ascii=False).replace("\x7f", "\\u007f")


def _format_candidate(kind: str, pattern: str | None, misfits: Column) -> Column:
    type_and_format = lit(kind).alias("type"), lit(pattern).cast("string").alias(
        "format"
    )
    return struct(*type_and_format, misfits.alias("misfits"))


def _write_new_file(spark: SparkSession, folder: str, name: str, text: str) -> str:
    paths = (
        storage.join(folder, f"{name}{f'-{n}' if n > 1 else ''}.toml") for n in count(1)
    )
    for path in paths:
        if not storage.exists(spark, path):
            storage.publish_text(spark, path, text)
        if storage.read_text(spark, path) == text:
            break
    return path


def _validate_draft(raw_df: DataFrame, schema: Schema, nulls: dict[str, int]) -> None:
    """Cast as the main job does; check types against `schema` and null counts against `nulls`."""
    typed_df = cast_to_schema(raw_df, schema)
    dtypes = {name: dtype for name, dtype in typed_df.dtypes if name in nulls}
    null_counts = typed_df.agg(
        array(*(count_if(column(name).isNull()) for name in dtypes))
    ).first()[0]
    for (name, dtype), null_count in zip(dtypes.items(), null_counts):
        if (dtype, null_count) != (schema.field(name).type, nulls[name]):
            raise DraftValidationError(
                f"{name} became {dtype} with {null_count} nulls, not {nulls[name]}"
            )
