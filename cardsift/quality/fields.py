"""Validate delivered fields against the schema and profile them, without modifying any rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit

from cardsift.config import Field, Rules, Schema
from cardsift.functions.measures import total
from cardsift.functions.parsing import column, empty_as_null, parse_as
from cardsift.operators.conform import get_field_text, parse_field, merge_date_and_time
from cardsift.operators.ranking import mode_with_count
from cardsift.operators.shapes import aggregate_to_rows, labels


def null_violations(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Count the rows where each required field is null after casting: missing, empty or malformed."""
    row_exprs = (
        [
            lit(name).alias("column_name"),
            count_if(parse_field(raw_df, schema.field(name)).isNull()).alias(
                "violations"
            ),
        ]
        for name in schema.required
    )
    return aggregate_to_rows(raw_df, row_exprs)


def count_type_violations(raw_df: DataFrame, schema: Schema, rules: Rules) -> DataFrame:
    """Count the values present and the parse failures for each field with a type or format."""
    row_exprs = []
    for name in merge_date_and_time(raw_df).columns:
        field = schema.field(name)
        expected = _expected_type(field, rules)
        if expected == "string":
            continue
        text = get_field_text(raw_df, name)
        parsed = parse_as(text, expected, field.format)
        row_exprs.append(
            [
                lit(name).alias("column_name"),
                lit(expected).alias("expected_type"),
                F.count(text).alias("checked"),
                (F.count(text) - F.count(parsed)).alias("violations"),
            ]
        )
    return aggregate_to_rows(raw_df, row_exprs)


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and empty strings per column; give distinct count, max length and mode of the rest."""
    value_counts_df = (
        raw_df.unpivot([], [column(name) for name in columns], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .unionByName(
            labels(raw_df.sparkSession, "column_name", columns),
            allowMissingColumns=True,
        )
    )
    count, value = col("count"), col("value")
    non_empty = empty_as_null(value)
    mode = mode_with_count(non_empty, count)
    return value_counts_df.groupBy("column_name").agg(
        total(count, where=value.isNull()).alias("null_count"),
        total(count, where=value == "").alias("empty_count"),
        F.count(non_empty).alias("distinct_count"),
        F.max(length(non_empty)).alias("max_length"),
        mode["value"].alias("top_value"),
        mode["count"].alias("top_count"),
    )


def _expected_type(field: Field, rules: Rules) -> str:
    """Return the type from the rules, else the schema. Formatted strings map to date or timestamp."""
    expected = rules.checked_types.get(field.name, field.type)
    if expected == "string" and field.format:
        return "timestamp" if "HH" in field.format else "date"
    return expected
