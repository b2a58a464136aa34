"""A merge-on-read table that upserts rows by key, writing only the changes.

The table consists of a large base and small delta layers, all in one versioned dataset. Each layer
holds the new rows for the keys in one upsert and supersedes earlier rows with those keys. Layers
are merged on read, and compacted into a new base once they become too many or too large.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsift.operators.joins import sparse_lookup_join
from cardsift.sources.datasets import VersionedDataset
from cardsift.sources.workspace import materialize_with_aggregate, release_materialized

# Compaction rewrites the whole table, so defer it until the layers exceed this fraction of base rows.
COMPACTION_RATIO = 0.25
MOST_LAYERS = 200

_LAYER_COLUMN = "_layer"
_LATEST_LAYER_COLUMN = "_newest_layer"


class LayeredTable:
    """A keyed table. Rows sharing a key are replaced together; null-key rows are never replaced."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.dataset = VersionedDataset(spark, path)
        self._key = key

    def exists(self) -> bool:
        return self.dataset.exists()

    def columns(self) -> list[str]:
        return [
            name
            for name in self.dataset.version().schema.names
            if name != _LAYER_COLUMN
        ]

    def start(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df` as its new base."""
        self.dataset.publish(
            df.withColumn(_LAYER_COLUMN, lit(0)), **notes | {"layers": []}
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Atomically upsert `df`, replacing all existing rows whose key appears in it."""
        updates_df, update_count = materialize_with_aggregate(df, F.count("*"))
        if update_count or notes:
            notes = {**self.dataset.notes(), **notes}
            existing_df = self.dataset.read()
            base_count = existing_df.count() - sum(notes["layers"])
            layer_counts = notes["layers"] = [*notes["layers"], update_count]
            layer_df = updates_df.withColumn(_LAYER_COLUMN, lit(len(layer_counts)))
            needs_compaction = (
                sum(layer_counts) > COMPACTION_RATIO * base_count
                or len(layer_counts) >= MOST_LAYERS
            )
            # A union would coerce mismatched column types, whereas an append rejects them.
            if needs_compaction and dict(layer_df.dtypes) == dict(existing_df.dtypes):
                all_layers_df = (
                    existing_df.unionByName(layer_df)
                    if len(layer_counts) > 1
                    else layer_df
                )
                retained_df = self._unhidden(
                    existing_df, all_layers_df, sum(layer_counts), store=True
                )
                # The latest rows cannot be superseded, so add them to the new base without a join.
                self.start(retained_df.unionByName(updates_df), **notes)
            else:
                self.dataset.append(layer_df, **notes)
        release_materialized(updates_df)

    def read(
        self,
        keys: DataFrame | None = None,
        store: bool = False,
        count: int | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`.

        `keys` should be materialized and have few duplicates per key. `store` and `count` (the
        number of keys) avoid extra scans; see `sparse_lookup_join`.
        """
        version = self.dataset.version()
        df = table_df = self.dataset.scan(version)
        if keys is not None:
            df = sparse_lookup_join(df, keys, self._key, "left_semi", store, count)
        if layer_counts := version.notes["layers"]:
            return self._unhidden(df, table_df, sum(layer_counts), store)
        return df.select(table_df.drop(_LAYER_COLUMN).columns)

    def _unhidden(
        self, df: DataFrame, table_df: DataFrame, count: int, store: bool
    ) -> DataFrame:
        """Return the rows of `df` not superseded by a later layer of `table_df`.

        `count` is the total number of rows in the delta layers.
        """
        layers_df = table_df.filter(col(_LAYER_COLUMN) > 0).dropna(subset=[self._key])
        latest_layer_df = layers_df.groupBy(self._key).agg(
            F.max(_LAYER_COLUMN).alias(_LATEST_LAYER_COLUMN)
        )
        is_current = col(_LATEST_LAYER_COLUMN).isNull() | (
            col(_LAYER_COLUMN) == col(_LATEST_LAYER_COLUMN)
        )
        joined_df = sparse_lookup_join(
            df, latest_layer_df, self._key, store=store, count=count
        )
        return joined_df.filter(is_current).select(table_df.drop(_LAYER_COLUMN).columns)
