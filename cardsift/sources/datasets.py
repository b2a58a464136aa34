"""Versioned Parquet datasets with atomic commits.

    <path>/_data/_write=<id>/category=fuel/...   immutable data files
    <path>/_versions/<number>.json               manifest with a version's layout and directories

Each change writes its data files to a new directory and then adds a small manifest. The highest
number is the current version, so writing the manifest is the only commit point. An earlier failure
leaves the dataset unchanged, data files are never moved, and readers see a consistent snapshot.

Concurrency is optimistic: if a job's version number is already taken, it retries with the next
one, provided the two changes do not conflict. A long-running compaction therefore neither blocks
concurrent loads nor is invalidated by them.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cache, reduce
from pathlib import PurePosixPath
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cardsift.config import ConfigError
from cardsift.functions.parsing import column
from cardsift.sources import folders, storage

log = logging.getLogger(__name__)

# Plain Parquet readers skip these names, so they cannot mistake several versions for one table.
DATA_DIR = "_data"
VERSIONS_DIR = "_versions"
WRITE_COLUMN = "_write"

# For each action, the concurrent actions that may commit first without a conflict. Compaction
# changes no rows, and an append touches no existing files. Every action conflicts with itself, so
# a committed write is never treated as still in progress.
_COMPATIBLE_CONCURRENT_ACTIONS = {
    "publish": {"compact"},
    "append": {"compact"},
    "compact": {"append"},
}

# Directories written by this process, which are the only ones it may delete.
_own_write_ids: set[str] = set()


class NotPublishedError(FileNotFoundError):
    """The requested dataset or version was never committed, or has been removed."""


class ConcurrentChangeError(RuntimeError):
    """Another job committed a conflicting version during this write. Nothing was committed."""


@dataclass(frozen=True)
class Version:
    number: int
    action: str
    """The operation that created it: publish, append, restore, compact, or adopt for external files."""
    schema: StructType
    partition_by: Sequence[str]
    compression: str
    folders: Sequence[str] = ()
    """The directories that hold its data files, relative to the dataset root."""
    notes: Mapping[str, Any] = field(default_factory=dict)
    """Job metadata committed with the data. Appends and compactions carry it forward."""
    based_on: int | None = None
    created_at: str | None = None

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        manifest = json.loads(text)
        return cls(**manifest | {"schema": StructType.fromJson(manifest["schema"])})


class VersionedDataset:
    """A versioned dataset at a path or URI. Instances are stateless, so any process can resume work.

    A complete plain Parquet directory from an external writer is read in place as version 0.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        manifest_names = storage.names(self.spark, self._within(VERSIONS_DIR), "*.json")
        adopted_versions = [0] if folders.is_complete(self.spark, self.path) else []
        return adopted_versions + sorted(
            int(name.removesuffix(".json")) for name in manifest_names
        )

    def exists(self) -> bool:
        return bool(self.numbers())

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def version(self, number: int | None = None) -> Version:
        """Return the manifest of a version (the current one by default)."""
        if not (version_numbers := self.numbers()):
            hint = "Run the job that writes it."
            raise NotPublishedError(f"No data is published at {self.path}. {hint}")
        if number is not None and number not in version_numbers:
            raise NotPublishedError(f"{self.path} has no version {number}.")
        return self._record(version_numbers[-1] if number is None else number)

    def history(self) -> list[Version]:
        return [self._record(number) for number in self.numbers()]

    def notes(self) -> Mapping[str, Any]:
        """Return the current version's job metadata, or an empty mapping if there is no version."""
        return self.version().notes if self.exists() else {}

    def folders(self, number: int | None = None) -> list[str]:
        """Return a version's data directories, for tools that read plain partitioned Parquet."""
        return [self._within(directory) for directory in self.version(number).folders]

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version, with partition columns last. Later commits do not affect the DataFrame."""
        return self.scan(self.version(number))

    def scan(self, version: Version, *extra_cols: Column) -> DataFrame:
        """Read the directories of `version`, adding `extra_cols`, which may reference `_metadata`."""
        managed_dirs = [
            directory
            for directory in version.folders
            if directory.startswith(f"{DATA_DIR}/")
        ]
        adopted_dirs = [
            directory
            for directory in version.folders
            if not directory.startswith(f"{DATA_DIR}/")
        ]
        managed_schema = StructType(
            [*version.schema, StructField(WRITE_COLUMN, StringType())]
        )
        try:
            dfs = (
                [self._load(managed_dirs, managed_schema, DATA_DIR)]
                if managed_dirs
                else []
            )
            if adopted_dirs or not managed_dirs:
                dfs.append(self._load(adopted_dirs, version.schema, ""))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            message = f"The files of version {version.number} of {self.path} have been removed."
            raise NotPublishedError(message) from error
        columns = [*map(column, version.schema.names), *extra_cols]
        return reduce(
            lambda left, right: left.union(right), (df.select(columns) for df in dfs)
        )

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str = "snappy",
        rows_per_file: int = 0,
        **notes: Any,
    ) -> Version:
        """Overwrite the dataset with `df` as a new version. `df` may read from the current version.

        See `folders.write_directory` for the file layout.
        """
        if self._holds_other_files():
            raise ConfigError(
                f"{self.path} holds something other than a dataset, and is not replaced"
            )
        schema = folders.move_partition_columns_last(df.schema, partition_by)
        partition_cols = list(partition_by)
        version = Version(
            self.next_number(),
            "publish",
            schema,
            partition_cols,
            compression,
            notes=notes,
        )
        return self._add(df, version, rows_per_file)

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> Version:
        """Append `df` using the current version's layout, or publish it if there is no version."""
        if not self.exists():
            return self.publish(df, partition_by, **notes)
        current = self.version()
        if _get_column_types(df.schema) != _get_column_types(current.schema):
            raise ConfigError(
                f"{self.path} has the columns {current.schema.simpleString()}"
            )
        if list(partition_by) != list(current.partition_by):
            raise ConfigError(
                f"{self.path} is partitioned by {list(current.partition_by)}"
            )
        return self._add(
            df, _build_next_version(current, "append", notes={**current.notes, **notes})
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version under a new version number, without copying data files."""
        target = self.version(number)
        self.scan(target)
        return self._commit(
            _build_next_version(target, "restore", number=self.next_number())
        )

    def refile(
        self,
        current: Version,
        replaced_dirs: Collection[str],
        df: DataFrame,
        rows_per_file: int,
    ) -> Version:
        """Commit a compaction that rewrites `replaced_dirs` of `current` from their rows in `df`."""
        retained_dirs = sorted(set(current.folders) - set(replaced_dirs))
        return self._add(
            df,
            _build_next_version(current, "compact", folders=retained_dirs),
            rows_per_file,
        )

    def superseded(self, keep: int = 1) -> list[str]:
        """List the paths not referenced by the latest `keep` versions, including failed writes.

        Directories of writes that may still be in progress are always excluded.
        """
        return [self._within(directory) for directory in self._superseded(keep)]

    def expire(self, keep: int = 1) -> list[str]:
        """Delete the `superseded` paths written by this process and return the remaining ones.

        Call this only once the older versions have no readers. Paths written by other runs are
        left for the caller to delete.
        """
        skipped_paths = []
        for directory in list(self._superseded(keep)):
            if "/".join(directory.split("/")[:2]) in _own_write_ids:
                storage.delete(self.spark, self._within(directory))
            else:
                skipped_paths.append(self._within(directory))
        if skipped_paths:
            log.warning(
                "%d superseded folders of earlier runs stay in %s",
                len(skipped_paths),
                self.path,
            )
        return skipped_paths

    def _add(self, df: DataFrame, version: Version, rows_per_file: int = 0) -> Version:
        """Write `df` to a new directory and commit it along with the version's existing ones."""
        write_dir = f"{DATA_DIR}/{WRITE_COLUMN}={version.number}-{version.action}-{uuid.uuid4().hex}"
        path = self._within(write_dir)
        partition_cols = version.partition_by
        _own_write_ids.add(write_dir)
        try:
            folders.write_directory(
                df, path, partition_cols, version.compression, rows_per_file
            )
        except Exception:
            storage.delete(self.spark, path)
            raise
        written_partitions = folders.partitions(self.spark, path, len(partition_cols))
        added_dirs = [
            f"{write_dir}/{partition}".removesuffix("/")
            for partition in written_partitions
        ]
        return self._commit(replace(version, folders=[*version.folders, *added_dirs]))

    def _commit(self, version: Version) -> Version:
        while True:
            version = replace(
                version, created_at=datetime.now(UTC).isoformat(timespec="seconds")
            )
            manifest_path = self._record_path(version.number)
            try:
                storage.publish_text(self.spark, manifest_path, version.to_json())
                return version
            except FileExistsError:
                version = self._behind(self._record(version.number), version)

    def _behind(self, committed: Version, pending: Version) -> Version:
        """Rebase `pending` onto the version that was concurrently committed under its number."""
        if not _can_commit_after(pending.action, committed.action):
            raise ConcurrentChangeError(
                f"another job has written version {committed.number} of {self.path} "
                f"({committed.action}), so this one ({pending.action}) must be run again"
            )
        if pending.action == "publish":
            return replace(pending, number=committed.number + 1)
        base_dirs = set(self._record(pending.based_on).folders)
        removed_dirs = base_dirs - set(pending.folders)
        retained_dirs = [
            directory
            for directory in committed.folders
            if directory not in removed_dirs
        ]
        added_dirs = [
            directory for directory in pending.folders if directory not in base_dirs
        ]
        notes = committed.notes if pending.action == "compact" else pending.notes
        return _build_next_version(
            committed, pending.action, folders=retained_dirs + added_dirs, notes=notes
        )

    def _record(self, number: int) -> Version:
        if number:
            return Version.from_json(
                storage.read_text(self.spark, self._record_path(number))
            )
        partition_cols = folders.partition_keys(self.spark, self.path)
        partition_dirs = folders.partitions(self.spark, self.path, len(partition_cols))
        schema = folders.read_stored_schema(self.spark, self.path)
        return Version(0, "adopt", schema, partition_cols, "snappy", partition_dirs)

    def _load(
        self, relative_dirs: Sequence[str], schema: StructType, base_dir: str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", self._within(base_dir)
        )
        return reader.parquet(
            *(storage.literal(self._within(directory)) for directory in relative_dirs)
        )

    def _superseded(self, keep: int) -> Iterator[str]:
        if keep < 1:
            raise ConfigError("at least the current version must be kept")
        version_numbers = self.numbers()
        referenced_dirs = {
            directory
            for number in version_numbers[-keep:]
            for directory in self._record(number).folders
        }
        ancestor_dirs = {
            str(parent)
            for name in referenced_dirs
            for parent in PurePosixPath(name).parents
        }
        get_action = cache(lambda number: self._record(number).action)

        def can_still_commit(write_dir: str) -> bool:
            planned_number, action = write_dir.partition("=")[2].split("-")[:2]
            committed_since = (
                number for number in version_numbers if number >= int(planned_number)
            )
            return all(
                _can_commit_after(action, get_action(number))
                for number in committed_since
            )

        def find_unreferenced(directory: str) -> Iterator[str]:
            if directory in ancestor_dirs:
                for name in storage.names(self.spark, self._within(directory), "*=*"):
                    yield from find_unreferenced(f"{directory}/{name}")
            elif directory not in referenced_dirs:
                yield directory

        for name in storage.names(
            self.spark, self.path, f"{DATA_DIR}/{WRITE_COLUMN}=*"
        ):
            if not can_still_commit(name):
                yield from find_unreferenced(name)
        if folders.is_complete(self.spark, self.path) and "" not in referenced_dirs:
            for name in storage.names(self.spark, self.path, "{*=*,*.parquet}"):
                yield from find_unreferenced(name)

    def _holds_other_files(self) -> bool:
        """Return whether the path holds files but no complete or partial dataset (likely a typo)."""
        if storage.is_file(self.spark, self.path):
            return True
        visible_glob = "[^_.]*"
        dataset_glob = f"{{{VERSIONS_DIR},*=*,part-*.parquet}}"
        has_visible_files, is_dataset = (
            storage.has_glob_match(self.spark, self._within(pattern))
            for pattern in (visible_glob, dataset_glob)
        )
        return has_visible_files and not is_dataset

    def _record_path(self, number: int) -> str:
        return self._within(f"{VERSIONS_DIR}/{number}.json")

    def _within(self, relative_path: str) -> str:
        return storage.join(self.path, relative_path)


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Atomically overwrite the dataset at `path` with `df`."""
    VersionedDataset(df.sparkSession, path).publish(df, partition_by, compression)


def read_dataset(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    return VersionedDataset(spark, path).read(version)


def overwrite_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset at `path` and read back the committed version."""
    dataset = VersionedDataset(df.sparkSession, path)
    return dataset.scan(dataset.publish(df, partition_by))


def _build_next_version(version: Version, action: str, **overrides: Any) -> Version:
    next_version = replace(
        version, number=version.number + 1, action=action, based_on=version.number
    )
    return replace(next_version, **overrides)


def _can_commit_after(action: str, committed_action: str) -> bool:
    return committed_action in _COMPATIBLE_CONCURRENT_ACTIONS.get(action, ())


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {
        struct_field.name: struct_field.dataType.simpleString()
        for struct_field in schema
    }
