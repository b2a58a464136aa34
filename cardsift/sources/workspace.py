"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cardsift import session
from cardsift.config import ConfigError
from cardsift.sources import storage

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not session.is_local(spark):
            raise ConfigError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI under the checkpoint directory."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return storage.qualify_path(
        spark, storage.join(get_checkpoint_dir(spark), "cardsift", name)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is reused or must stay stable across evaluations."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    Prefer this to `checkpoint` for large results and in loops: it allows column pruning, and gives
    the optimizer the actual size instead of an estimate that is squared by every self-join. Upstream
    shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "intermediate")
    with session.switched_on(spark, SHUFFLE_CLEANUP_KEY):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _intermediate_dfs.get([]).append(materialized_df)
    return materialized_df


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate during the write, avoiding a second scan."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def tidying() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized in the block and release them on exit, even on error."""
    tracked_dfs: list[DataFrame] = []
    token = _intermediate_dfs.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _intermediate_dfs.reset(token)
        release_materialized(*tracked_dfs)


def only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and release its materialized intermediates."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with tidying() as tracked_dfs:
            materialize(compute(*args, **kwargs))
            result_df = tracked_dfs.pop()
        _intermediate_dfs.get([]).append(result_df)
        return result_df

    return wrapper


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer needed; ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            storage.delete(df.sparkSession, path)


def resolve_job_dir(spark: SparkSession, job_dir: str | None, job_name: str) -> str:
    """Return a job's output and state directory: `job_dir`, or a temporary path for a one-off run."""
    return job_dir or new_temp_path(spark, job_name)


def new_run_dir(spark: SparkSession, job_dir: str | None, job_name: str) -> str:
    """Return the next `run-<number>` path in `job_dir`, for jobs that rewrite all output each run."""
    if not job_dir:
        return new_temp_path(spark, job_name)
    suffixes = (
        name.removeprefix("run-") for name in storage.names(spark, job_dir, "run-*")
    )
    last_run = max(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
    )
    run_dir = storage.join(job_dir, f"run-{last_run + 1}")
    log.info("This run of %s writes to %s", job_name, run_dir)
    return run_dir
