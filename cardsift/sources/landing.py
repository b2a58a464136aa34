"""Readers for landing directories of pipe-delimited files with a header line, read as strings.

A delivery is a `.csv` file at the top level of the directory. All reads use Spark's built-in
readers, so they work on any storage the session can access, stay in the JVM, and split large files
across tasks.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from cardsift.config import ConfigError
from cardsift.functions.parsing import empty_as_null
from cardsift.layout import EVENT_TIME_COL, TIME_PART_COLUMNS
from cardsift.operators.joins import lookup_join
from cardsift.operators.shapes import repeat_rows
from cardsift.sources import hidden, storage
from cardsift.sources.workspace import materialize

# CSV dialect of the export. A backslash only escapes a quote inside a quoted field.
CSV_DIALECT = {
    "sep": "|",
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\0",
}

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\"|\\)*+"'

_HEADER_ERROR_PATTERN = re.compile(
    "CSV header does not conform|Number of column in CSV header"
)


class NoDeliveriesError(FileNotFoundError):
    """Raised when a landing directory contains no delivery files."""


def is_delivery_file(file_name: Column) -> Column:
    """Return whether a path relative to the landing directory is a delivery file."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_line(line: Column, separator: str = CSV_DIALECT["sep"]) -> Column:
    """Split a line into raw fields, preserving quotes."""
    escaped_sep = re.escape(separator)
    field_pattern = rf"{escaped_sep}({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+)"
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern))


def parse_header(line: Column, separator: str = CSV_DIALECT["sep"]) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_line(line, separator), _unquote)


def read_csv_directory(
    spark: SparkSession, directory: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read delivery files that share the same header; `directory` may also be a single file.

    Spark matches columns by position, so a header mismatch in any selected column fails the read
    instead of silently swapping values.
    """
    paths, mount_options = _resolve_delivery_paths(spark, directory)
    reader = spark.read.options(**{**CSV_DIALECT, **(options or {}), **mount_options})
    return reader.csv(paths, header=True, enforceSchema=False)


@contextmanager
def explaining_header_errors() -> Iterator[None]:
    """Re-raise a header mismatch from `read_csv_directory` as an actionable `ConfigError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if not _HEADER_ERROR_PATTERN.search(str(error)):
            raise
        hint = "find them with 'cardsift audit', or set mixed_headers = true"
        raise ConfigError(
            f"the landing files have different headers; {hint}"
        ) from error


def read_by_header(
    spark: SparkSession,
    directory: str,
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `file_name` and `columns` from delivery files whose headers may differ.

    The first line of each file is its header, and every other non-blank line is a row. Columns
    missing from a file are null for its rows. Headers are extracted eagerly by a scan that does not
    parse fields. A single scan then reads all files, regardless of the number of distinct headers.
    """
    parsed_df = _parse_rows(spark, directory, columns, _get_separator(options))
    return parsed_df.select(
        "file_name", *(_get_field(i).alias(name) for i, name in enumerate(columns))
    )


def read_mixed_deliveries(
    spark: SparkSession,
    directory: str,
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read like `read_by_header`, normalizing the event time into a single column.

    Concatenates the date and time fields if a file has both, and otherwise uses its event time field.
    """
    other_cols = [
        name for name in columns if name not in (EVENT_TIME_COL, *TIME_PART_COLUMNS)
    ]
    date_idx, time_idx, event_time_idx = range(len(other_cols), len(other_cols) + 3)
    parsed_df = _parse_rows(
        spark,
        directory,
        [*other_cols, *TIME_PART_COLUMNS, EVENT_TIME_COL],
        _get_separator(options),
    )
    has_date_and_time = (col("places")[date_idx] >= 0) & (col("places")[time_idx] >= 0)
    combined_time = concat(_get_field(date_idx), lit(" "), _get_field(time_idx))
    return parsed_df.select(
        *(_get_field(i).alias(name) for i, name in enumerate(other_cols)),
        when(has_date_and_time, combined_time)
        .otherwise(_get_field(event_time_idx))
        .alias(EVENT_TIME_COL),
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read all files in a directory as `file_name`, `line_no` and `line`.

    `line_no` is a sort key within a file, not a consecutive line number. Hidden files (names
    starting with '_' or '.') are read only if they are deliveries.
    """
    aliases, mount_options = hidden.create_path_aliases(
        spark, directory, _list_delivery_names(spark, directory, "[_.]*")
    )
    text_df = spark.read.options(**mount_options).text(
        [directory, *aliases], recursiveFileLookup=True
    )
    return _add_line_numbers(text_df).select(
        _file_name_column(spark, directory), "line_no", "line"
    )


def _parse_rows(
    spark: SparkSession, directory: str, columns: Sequence[str], separator: str
) -> DataFrame:
    """Parse each data row into `file_name`, `fields` and `places` (the field index of each column).

    A task cannot tell which of its lines is the first in a file. However, all lines in the same
    class as the header (see `_classify_line`) produce the same row, so the scan drops them all and
    then restores all but one.
    """
    paths, mount_options = _resolve_delivery_paths(spark, directory)
    lines_df = _add_line_numbers(spark.read.options(**mount_options).text(paths))
    line, header = col("line"), col("header")
    line_class = _classify_line(line, columns, separator)
    header_names = parse_header(header, separator)
    positions = transform(
        lit(list(columns)), lambda name: array_position(header_names, name) - 1
    )
    layout_cols = _file_name_column(spark, directory), positions.cast(
        "array<int>"
    ).alias("places")
    layouts_df = materialize(
        _extract_headers(lines_df, line_class).select("*", *layout_cols)
    )

    matches_header = when(header == "", line_class == "").otherwise(
        line.eqNullSafe(header)
    )
    non_blank_df = lines_df.select("file_path", "line").filter(~is_blank(line))
    body_df = lookup_join(non_blank_df, layouts_df, ["file_path"], "inner").filter(
        ~matches_header
    )
    restored_df = repeat_rows(layouts_df.dropna(subset=["header"]), col("alike") - 1)
    rows_df = body_df.select("file_name", "places", line).union(
        restored_df.select("file_name", "places", header)
    )
    # Use a generator so each line is split only once, however often `fields` is used downstream.
    fields = explode(array(_parse_fields(line, separator))).alias("fields")
    return rows_df.select("file_name", "places", fields)


def _classify_line(line: Column, columns: Sequence[str], separator: str) -> Column:
    """Return the line if it may contain a requested column name, null if blank, and "" otherwise.

    If a header has none of the requested columns, every row is all-null regardless of its content.
    """
    name_variants = (
        variant for name in columns for variant in (name, name.replace('"', '\\"'))
    )
    name_pattern = "|".join(map(re.escape, dict.fromkeys(name_variants)))
    escaped_sep = re.escape(separator)
    padded_line = concat(lit(separator), line, lit(separator))
    return when(
        padded_line.rlike(f'{escaped_sep}"?(?:{name_pattern})"?{escaped_sep}'), line
    ).when(~is_blank(line), "")


def _extract_headers(lines_df: DataFrame, line_class: Column) -> DataFrame:
    """Return each file's first-line class (`header`) and the line count of that class (`alike`)."""
    # The first aggregation has only numeric values, so Spark can run it without sorting the lines.
    per_split_df = lines_df.groupBy(
        "file_path", line_class.alias("header"), "line_no.split_start"
    ).agg(F.min("line_no.serial").alias("serial"), count("*").alias("alike"))
    per_class_df = per_split_df.groupBy("file_path", "header").agg(
        F.min(struct("split_start", "serial")).alias("line_no"),
        F.sum("alike").alias("alike"),
    )
    first_line = min_by(struct("header", "alike"), "line_no")
    return (
        per_class_df.groupBy("file_path")
        .agg(first_line.alias("first"))
        .select("file_path", "first.*")
    )


def _parse_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, with a fast path for the common case of no quotes."""
    simple_split = split(line, re.escape(separator))
    return when(line.contains('"'), parse_header(line, separator)).otherwise(
        simple_split
    )


def _get_field(index: int) -> Column:
    return empty_as_null(get("fields", col("places")[index]))


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    sort_key = struct(
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
    )
    return text_df.select(
        "_metadata.file_path", sort_key.alias("line_no"), col("value").alias("line")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('\\"'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def _get_separator(options: Mapping[str, str] | None) -> str:
    dialect = {**CSV_DIALECT, **(options or {})}
    if unsupported := [
        name
        for name in dialect
        if name != "sep" and dialect[name] != CSV_DIALECT.get(name)
    ]:
        raise ConfigError(
            f"with mixed headers only the CSV option sep may be set, not {unsupported}"
        )
    return dialect["sep"]


def _resolve_delivery_paths(
    spark: SparkSession, directory: str
) -> tuple[list[str], dict[str, str]]:
    """Return the input paths of the delivery files and the reader options needed to access them."""
    visible_glob = storage.join(storage.literal(directory), "[^_.]*.csv")
    if storage.is_file(spark, directory):
        directory, _, name = storage.qualify_path(spark, directory).rpartition("/")
        patterns, file_names = [], [name]
    elif storage.has_glob_match(spark, f"{visible_glob}/*"):
        # List files explicitly, as the glob would also read subdirectories named `*.csv`.
        patterns, file_names = [], _list_delivery_names(spark, directory, "*.csv")
    else:
        patterns = [visible_glob] if storage.has_glob_match(spark, visible_glob) else []
        file_names = _list_delivery_names(spark, directory, "[_.]*")
    if not (patterns or file_names):
        raise NoDeliveriesError(f"The landing folder {directory} has no .csv file.")
    aliases, mount_options = hidden.create_path_aliases(
        spark, directory, list(filter(hidden.is_hidden, file_names))
    )
    visible_paths = (
        storage.join(directory, name)
        for name in file_names
        if not hidden.is_hidden(name)
    )
    return [*patterns, *map(storage.literal, visible_paths), *aliases], mount_options


def _list_delivery_names(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    subdirs = {
        path.partition("/")[0]
        for path in storage.names(spark, directory, f"{pattern}/*")
    }
    matched_names = storage.names(spark, directory, pattern)
    return [
        name for name in matched_names if name.endswith(".csv") and name not in subdirs
    ]


def _file_name_column(spark: SparkSession, directory: str) -> Column:
    uri = col("file_path")
    name = coalesce(
        hidden.resolve_alias_name(uri), storage.relative_path(spark, directory, uri)
    )
    return name.alias("file_name")
