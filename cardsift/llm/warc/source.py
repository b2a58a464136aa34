"""The `warc` Spark data source.

The reader accepts a file, or a directory that is searched recursively for `.warc` and `.warc.gz`
files. Filters on `HEADER_COLUMNS` are pushed down and evaluated on a record's headers before its
block is read. A schema without `payload` skips all payloads. A corrupt file raises an error.

The writer appends files to a directory. It accepts the columns in `HEADER_COLUMNS`, a `headers` map
of additional headers, `http_head` and `payload`. Only `record_type` is required.
"""

import io
import json
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.warc.records import (
    MalformedArchive,
    Record,
    format_record,
    read_records,
)
from cardsift.llm.workers import SLICE_BYTES, Batches, iter_rows, ship_library
from cardsift.sources.direct import FileSystemOptions, locate, resolve_arrow_path

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "file": "string",
    "offset": "bigint",
}

PARTITION_BYTES = 32 * 2**20
FILE_BYTES = 256 * 2**20
_ROWS_PER_BATCH = 4096

# Spark redacts options with "secret" in their name from query plans and logs.
STORAGE_SECRETS_OPTION = "storageSecrets"

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def path_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return data source options for `path`, based on the session's mounts and credentials."""
    uri, fs_options = locate(spark, path)
    return {"path": uri, STORAGE_SECRETS_OPTION: json.dumps(fs_options)}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    **options: int,
) -> DataFrame:
    """Read WARC files into a DataFrame with one row per record. Missing headers are null."""
    register(spark)
    reader = (
        spark.read.format(WarcSource.name()).schema(_schema(columns)).options(**options)
    )
    return reader.load(**path_options(spark, path))


class WarcSource(ds.DataSource):
    """WARC data source. Options: `partitionBytes` (read), `fileBytes` and `compress` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], self._access(), schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or choose a new folder"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(self.options["path"], self._access(), compress, file_bytes)

    def _access(self) -> FileSystemOptions:
        return json.loads(self.options.get(STORAGE_SECRETS_OPTION, "{}"))


@dataclass
class WarcInputPartition(ds.InputPartition):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        uri: str,
        fs_options: FileSystemOptions,
        schema: StructType,
        partition_bytes: int,
    ) -> None:
        self._uri, self._access = uri, fs_options
        self._schema = schema
        self._partition_bytes = partition_bytes
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[WarcInputPartition]:
        """Bin-pack whole files into partitions, grouping small files together.

        Files are not splittable, because a record boundary is indistinguishable from payload bytes.
        """
        filesystem, path = resolve_arrow_path(self._uri, self._access)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        partitions = [WarcInputPartition([])]
        remaining_bytes = self._partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes and partitions[-1].paths:
                partitions.append(WarcInputPartition([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions

    def read(self, partition: WarcInputPartition) -> Batches:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for path, record in self._records(partition):
            rows.append(_record_to_row(record, path))
            batch_bytes += len(record.payload or b"")
            if batch_bytes >= SLICE_BYTES or len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, partition: WarcInputPartition) -> Iterator[tuple[str, Record]]:
        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                _evaluate_filter(condition, headers) for condition in self.filters
            )

        filesystem, _ = resolve_arrow_path(self._uri, self._access)
        for path in partition.paths:
            with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
                try:
                    for record in read_records(
                        file, matches_filters, "payload" in self._schema.names
                    ):
                        yield path, record
                except MalformedArchive as error:
                    raise MalformedArchive(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Write hidden staging files, and commit only those from task attempts that Spark accepts."""

    def __init__(
        self, uri: str, fs_options: FileSystemOptions, compress: bool, file_bytes: int
    ) -> None:
        self._uri, self._access = uri, fs_options
        self._compress = compress
        self._file_bytes = file_bytes

    def write(self, iterator: Batches) -> WarcCommitMessage:
        filesystem, output_dir = resolve_arrow_path(self._uri, self._access)
        filesystem.create_dir(output_dir)
        rows = (
            dict(zip(batch.schema.names, row))
            for batch in iterator
            for row in iter_rows([batch])
        )
        records = (_row_to_record(row, self._compress) for row in rows)
        file_names = []
        for first_record in records:
            suffix = ".warc.gz" if self._compress else ".warc"
            file_names.append(
                f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{suffix}"
            )
            with filesystem.open_output_stream(
                _staging_path(output_dir, file_names[-1]), None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_arrow_path(self._uri, self._access)
        filesystem.create_dir(output_dir)
        _for_each_file(
            messages,
            lambda name: filesystem.move(
                _staging_path(output_dir, name), f"{output_dir}/{name}"
            ),
        )

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_arrow_path(self._uri, self._access)
        _for_each_file(
            messages,
            lambda name: filesystem.delete_file(_staging_path(output_dir, name)),
        )


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)


def _is_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz"))


def _staging_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/.{name}.open"


def _for_each_file(
    messages: list[WarcCommitMessage | None], action: Callable[[str], None]
) -> None:
    with ThreadPoolExecutor(32) as pool:
        list(
            pool.map(
                action,
                (name for message in messages if message for name in message.names),
            )
        )


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    if column == "content_length":
        return int(headers["content-length"])
    return headers.get(HEADER_COLUMNS[column].lower())


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    if not is_supported or (isinstance(condition, ds.In) and None in condition.value):
        return False
    return condition.attribute in [
        (name,) for name in (*HEADER_COLUMNS, "content_length")
    ]


def _evaluate_filter(condition: ds.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter on the headers using SQL's three-valued logic, where None is unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, condition.attribute[0])
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _record_to_row(record: Record, path: str) -> dict:
    header_values = {
        name: _get_header_value(record.headers, name)
        for name in (*HEADER_COLUMNS, "content_length")
    }
    return {**header_values, **record._asdict(), "file": path}


def _row_to_record(row: dict, compress: bool) -> bytes:
    headers = {field: row.get(name) for name, field in HEADER_COLUMNS.items()}
    headers["WARC-Type"] = row["record_type"] or "resource"
    headers["WARC-Record-ID"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
    headers["WARC-Date"] = row.get("date") or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    reserved_names = {name.lower() for name in (*headers, "Content-Length")}
    headers |= {
        k: v
        for k, v in dict(row.get("headers") or ()).items()
        if k.lower() not in reserved_names
    }
    block = (row.get("http_head") or "").encode() + (row.get("payload") or b"")
    return format_record(headers, block, compress)
