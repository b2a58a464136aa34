"""A partitioned table whose write cost depends only on the affected partitions.

Rows are partitioned by a value such as a category or week. Each commit writes new data directories,
then a manifest listing the directories of every partition. Readers use the latest manifest, so they
always see a consistent snapshot. Only one writer at a time is supported.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.sources import datasets, storage

PARTITION_COLUMN = "part"

# Compact a partition when another append could spread it over more than this many directories.
MOST_FOLDERS = 8


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values of `df` as strings."""
    return [
        value
        for (value,) in df.select(partition_expr.cast("string")).distinct().collect()
    ]


class PartitionedTable:
    """A manifest-based table. Partition values must be non-null, non-empty strings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        manifests = storage.matches(spark, storage.join(path, "manifests", "*.json"))
        self.version = max(
            (int(re.findall(r"(\d+)\.json$", m)[0]) for m in manifests), default=-1
        )
        self._manifest = {"parts": {}, "notes": {}}
        if self.exists:
            self._manifest = json.loads(storage.read_text(spark, self._manifest_path()))
        self._made: set[str] = set()

    @property
    def exists(self) -> bool:
        return self.version >= 0

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded by writers; later values overwrite earlier ones."""
        return self._manifest["notes"]

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current data directories of the given partitions (default: all)."""
        partition_dirs = self._manifest["parts"]
        partitions = partition_dirs if parts is None else parts
        return [
            storage.join(self.path, directory)
            for name in partitions
            for directory in partition_dirs.get(name, ())
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        if not self.exists:
            raise datasets.NotPublishedError(f"No table is stored at {self.path}.")
        schema = StructType.fromJson(self._manifest["schema"])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*self.folders(parts))

    def replace(
        self,
        parts: Collection[str],
        df: DataFrame,
        partition_expr: Column,
        **notes: Any,
    ) -> None:
        """Atomically drop the partitions in `parts` and add `df`, partitioned by `partition_expr`."""
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, partition_expr.cast("string")
        ).hint("rebalance", PARTITION_COLUMN)
        commit_dir = f"data/{self.version + 1}-{uuid.uuid4().hex}"
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            storage.join(self.path, commit_dir)
        )

        old_partitions = self._manifest["parts"]
        new_partitions = {
            name: list(dirs)
            for name, dirs in old_partitions.items()
            if name not in parts
        }
        for written_path in storage.matches(
            self.spark, storage.join(self.path, commit_dir, f"{PARTITION_COLUMN}=*")
        ):
            dir_name = written_path.rpartition("/")[2]
            new_partitions.setdefault(unquote(dir_name.partition("=")[2]), []).append(
                f"{commit_dir}/{dir_name}"
            )
            self._made.add(f"{commit_dir}/{dir_name}")
        # Retain the previous snapshot so in-flight reads can finish; older directories can expire.
        self._expire(in_use=[*old_partitions.values(), *new_partitions.values()])
        manifest = {
            "schema": df.schema.jsonValue(),
            "parts": new_partitions,
            "notes": self.notes | notes,
        }
        storage.publish_text(
            self.spark, self._manifest_path(ahead=1), json.dumps(manifest)
        )
        self.version, self._manifest = self.version + 1, manifest

    def append(self, df: DataFrame, partition_expr: Column, **notes: Any) -> None:
        """Append rows and compact any partitions fragmented by earlier appends."""
        partition_dirs = self._manifest["parts"]
        fragmented = [
            name for name, dirs in partition_dirs.items() if len(dirs) >= MOST_FOLDERS
        ]
        if fragmented:
            df = df.unionByName(self.read(fragmented))
        self.replace(fragmented, df, partition_expr, **notes)

    def expire(self) -> None:
        """Delete superseded directories written by this instance. Call only after readers finish."""
        self._expire(in_use=self._manifest["parts"].values())

    def superseded(self) -> list[str]:
        """List unreferenced data directories. Those from earlier runs must be deleted manually."""
        current_dirs = {
            storage.qualify_path(self.spark, directory) for directory in self.folders()
        }
        all_dirs = storage.matches(
            self.spark, storage.join(self.path, "data", "*", f"{PARTITION_COLUMN}=*")
        )
        return [directory for directory in all_dirs if directory not in current_dirs]

    def _expire(self, in_use: Iterable[list[str]]) -> None:
        for directory in self._made.difference(*in_use):
            storage.delete(self.spark, storage.join(self.path, directory))
            self._made.remove(directory)

    def _manifest_path(self, ahead: int = 0) -> str:
        return storage.join(self.path, "manifests", f"{self.version + ahead}.json")
