"""SparkSession setup for the CLI. Library functions accept any session."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Streaming state is retained for as long as late data may arrive, so it does not fit in the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs compute in UTC regardless of this setting; it makes displayed timestamps match.
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so have Spark split generated code for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    **ROCKSDB_STATE_STORE_SETTINGS,
}

_conf_override_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}


def get_or_create_session(name: str = "cardsift") -> SparkSession:
    """Return the active session or create one. Master and resources come from `spark-submit`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()
    )
    # Spark logs a warning with a stack trace for every glob path, which looks like a failure.
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "ERROR"))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily enable a Spark config, restoring it when the last overlapping `with` block exits."""
    with _conf_override_lock:
        original_value, ref_count = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        _conf_overrides[spark, name] = original_value, ref_count + 1
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        with _conf_override_lock:
            original_value, ref_count = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
