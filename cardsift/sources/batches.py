"""Tables written in numbered batches, for jobs that must be safe to interrupt and retry.

Each attempt at a batch writes to its own directory and is committed by a success marker. An
interrupted job leaves a directory without a marker, which readers skip. If a batch has several
committed attempts, readers use the latest. Each table supports only one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import LongType

from cardsift.sources import datasets, folders, storage

BATCH_COLUMN = "batch"

_ATTEMPT = "_attempt"


class BatchDirectory:
    """A directory of numbered batches, read together as a log or individually as table versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def numbers(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return list(self._complete())

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return bool(self._complete(str(batch_id)))

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        attempt = (
            self._last_attempts(f"{BATCH_COLUMN}={batch_id}/{_ATTEMPT}=*").get(
                batch_id, -1
            )
            + 1
        )
        folders.write_directory(df, self._folder(batch_id, attempt), partition_by)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in the `batch` column."""
        attempts = self._complete()
        paths = [
            self._folder(n, attempts[n])
            for n in (attempts if batch_ids is None else batch_ids)
        ]
        if not paths:
            raise datasets.NotPublishedError(f"No batch is complete at {self.path}.")
        schema = folders.read_stored_schema(self.spark, paths[-1])
        reader = self.spark.read.schema(
            schema.add(BATCH_COLUMN, LongType()).add(_ATTEMPT, LongType())
        )
        return reader.option("basePath", self.path).parquet(*paths).drop(_ATTEMPT)

    def latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.numbers()[-1:]).drop(BATCH_COLUMN)

    def _complete(self, batch_glob: str = "*") -> dict[int, int]:
        return self._last_attempts(
            f"{BATCH_COLUMN}={batch_glob}/{_ATTEMPT}=*/{folders.SUCCESS_MARKER}"
        )

    def _last_attempts(self, pattern: str) -> dict[int, int]:
        matches = storage.names(self.spark, self.path, pattern)
        return dict(
            sorted(tuple(map(int, re.findall(r"=(\d+)", name))) for name in matches)
        )

    def _folder(self, batch_id: int, attempt: int) -> str:
        return storage.join(
            self.path, f"{BATCH_COLUMN}={batch_id}", f"{_ATTEMPT}={attempt}"
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert cost scales with the change size.

    Each batch holds the new rows for the changed keys. Readers take the latest row per key,
    starting from a full snapshot that is written every `snapshot_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self.changes = BatchDirectory(spark, storage.join(path, "changes"))
        self._snapshots = BatchDirectory(spark, storage.join(path, "snapshots"))
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write the changed rows as batch `batch_id`, and take a snapshot if one is due."""
        self.changes.write(batch_id, changes_df)
        if len(self._unread_batches()[1]) >= self._snapshot_every:
            self._snapshots.write(batch_id, self.read())

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = self._unread_batches()
        if snapshot_ids and not change_ids:
            return self._snapshots.read(snapshot_ids).drop(BATCH_COLUMN)
        df = self.changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        elif len(change_ids) == 1:
            return df.drop(BATCH_COLUMN)
        columns = [name for name in df.columns if name != BATCH_COLUMN]
        latest_value_aggs = [
            max_by(name, BATCH_COLUMN).alias(name)
            for name in columns
            if name not in self._key
        ]
        return df.groupBy(*self._key).agg(*latest_value_aggs).select(*columns)

    def _unread_batches(self) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.numbers()
            if batch_id > last_snapshot_id
        ]
