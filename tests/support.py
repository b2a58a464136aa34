"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.sources import datasets, folders, storage
from cardsift.sources.tables import ALL_TABLES, Table


def start_session() -> SparkSession:
    """Start a local session in a non-UTC time zone, since results must not depend on the zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(table: Table, data_dir: Path | str, rows: Iterable[dict]) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    staging_path = table_dir / ".incoming"
    pq.write_table(make_arrow_table(table.schema, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def mount_directory(spark: SparkSession, directory: Path) -> str:
    """Return a ViewFS URI for a local directory, resolvable only by Hadoop with this session's config."""
    mount_table = uuid.uuid4().hex
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./bucket", directory.as_uri()
    )
    return f"viewfs://{mount_table}/bucket"


def get_parquet_file_sizes(directory: Path) -> dict[Path, int]:
    """Return the size in bytes of each Parquet file under a directory, keyed by path."""
    return {
        file: file.stat().st_size
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }


@contextmanager
def stop_before_commit(
    path_part: str, raises: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Fail the job after it writes data to a path containing `path_part`, but before it commits."""
    original_write_text = storage.write_text

    def fail_on_commit(spark: SparkSession, path: str, text: str) -> None:
        is_commit_metadata = (
            "/manifests/" in path or f"/{datasets.VERSIONS_DIR}/" in path
        )
        if path_part in path and (
            is_commit_metadata or path.endswith(folders.SUCCESS_MARKER)
        ):
            raise InterruptedError(path)
        original_write_text(spark, path, text)

    with mock.patch.object(storage, "write_text", fail_on_commit), pytest.raises(
        raises
    ):
        yield


def delete_last_commit(job_dir: Path) -> None:
    """Delete each streaming checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not reorder rows."""
    exact_values = [
        (index, str(value))
        for index, value in enumerate(row)
        if not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
