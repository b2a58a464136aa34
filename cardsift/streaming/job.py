"""Run streaming queries with exactly-once output across stops and restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift import session
from cardsift.sources import storage
from cardsift.sources.batches import KeyedTable

Reader = Callable[[], DataFrame]


class StreamJob:
    """Manage a job's streaming queries, with their outputs and checkpoints in one directory.

    By default a job processes the available data and exits; rerun it on the same directory to
    resume. If `every` sets a trigger interval, such as '1 minute', it polls for new files until
    it is stopped.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self._folder = job_dir
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._running: list[StreamingQuery] = []

    def path(self, name: str) -> str:
        return storage.join(self._folder, name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Reader:
        """Start appending to a Parquet sink, whose metadata log commits each batch atomically."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        self._start(name, writer.partitionBy(*partition_by) if partition_by else writer)
        return lambda: self.spark.read.schema(df.schema).parquet(self.path(name))

    def upsert(
        self, name: str, aggregated_df: DataFrame, key_columns: Sequence[str]
    ) -> Reader:
        """Start upserting a streaming aggregate into a table; each batch writes changed rows."""
        table = KeyedTable(self.spark, self.path(name), key_columns)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.changes.has(batch_id):
                # A replayed batch is already written, but must be computed for state to advance.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                table.upsert(batch_id, batch_df)

        self._start(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )
        return lambda: (
            table.read() if table.changes.numbers() else self.nothing(aggregated_df)
        )

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Start passing each batch and its id to `process_batch`. Batches may be replayed."""
        self._start(name, df.writeStream.foreachBatch(process_batch))

    def nothing(self, df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the schema of `df`, for a query with no input yet."""
        return self.spark.createDataFrame([], df.schema)

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self._running]):
                pass
        finally:
            for query in self._running:
                query.stop()
            self._running.clear()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        with _use_rocksdb_state_store(self.spark):
            self._running.append(writer.trigger(**self._trigger).start())


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Unlike its batch counterpart, a streaming `dropDuplicates` does no map-side aggregation, so
    every copy of a heavily duplicated row would be shuffled to the same task, causing skew.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """On a cluster, start queries with RocksDB unless a state store provider is already set.

    A query copies the configuration when it starts, so the session can be restored right away.
    """
    unset_keys = [
        key
        for key in session.ROCKSDB_STATE_STORE_SETTINGS
        if spark.conf.get(key, None) is None
    ]
    temporary_keys = (
        unset_keys
        if session.STATE_STORE_PROVIDER_KEY in unset_keys
        and not session.is_local(spark)
        else []
    )
    for key in temporary_keys:
        spark.conf.set(key, session.ROCKSDB_STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in temporary_keys:
            spark.conf.unset(key)
