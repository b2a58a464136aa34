"""Cast raw string columns to the types declared in a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from cardsift.config import Field, Schema
from cardsift.functions.parsing import column, empty_as_null, parse_as
from cardsift.layout import INGESTION_COLUMNS, EVENT_TIME_COL, TIME_PART_COLUMNS


def get_field_text(df: DataFrame, field_name: str) -> Column:
    """Return a field as a string, or null if it is empty or missing.

    The event time is concatenated from the date and time columns if both exist.
    """
    if field_name == EVENT_TIME_COL and _has_time_parts(df):
        date, time = (empty_as_null(col(part)) for part in TIME_PART_COLUMNS)
        return concat(date, lit(" "), time)
    if field_name in df.columns:
        return empty_as_null(column(field_name).cast("string"))
    return lit(None).cast("string")


def parse_field(df: DataFrame, field: Field) -> Column:
    """Parse a field to its declared type, returning null if it is empty, missing or malformed."""
    return parse_as(get_field_text(df, field.name), field.type, field.format)


def merge_date_and_time(df: DataFrame) -> DataFrame:
    """Replace the date and time columns, if both exist, with one trailing string column."""
    if not _has_time_parts(df):
        return df
    return df.withColumn(EVENT_TIME_COL, get_field_text(df, EVENT_TIME_COL)).drop(
        *TIME_PART_COLUMNS
    )


def cast_to_schema(df: DataFrame, schema: Schema, strict: bool = False) -> DataFrame:
    """Cast each string column to its declared type, keeping all rows.

    Empty strings become null. Malformed values become null, or raise an error if `strict` is set.
    Missing columns are skipped; undeclared and already typed columns pass through. An event time
    merged from the date and time columns is cast to timestamp unless declared otherwise.
    """
    if _has_time_parts(df) and EVENT_TIME_COL not in schema.names:
        schema = Schema((*schema.fields, Field(EVENT_TIME_COL, "timestamp")))
    df = merge_date_and_time(df)
    typed_cols = {
        name: _cast_field(schema.field(name), strict) for name in _string_columns(df)
    }
    return df.withColumns(typed_cols)


def select_schema_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the declared columns, in schema order."""
    return df.select(*(column(name) for name in schema.names if name in df.columns))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns except ingestion metadata."""
    return df.withColumns(
        {name: empty_as_null(column(name)) for name in _string_columns(df)}
    )


def _has_time_parts(df: DataFrame) -> bool:
    return set(TIME_PART_COLUMNS) <= set(df.columns)


def _string_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in INGESTION_COLUMNS
    ]


def _cast_field(field: Field, strict: bool) -> Column:
    raw_value = column(field.name)
    parsed_value = parse_as(raw_value, field.type, field.format)
    if not strict:
        return parsed_value
    # Omit the value from the error message because it may contain PII.
    parse_error = raise_error(
        f"{field.name} holds a value that is no valid {field.type}"
    )
    return when((raw_value != "") & parsed_value.isNull(), parse_error).otherwise(
        parsed_value
    )
