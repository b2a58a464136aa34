"""Helpers for listing paths and managing small marker files on any Spark-supported file system.

All operations use the Hadoop FileSystem API with the session's configuration and credentials, just
like Spark's readers and writers.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from cardsift.config import ConfigError


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI without normalizing it."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, using the session's default file system if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def unmounted(spark: SparkSession, path: str) -> str:
    """Qualify a path and resolve any `viewfs` mount to its target. The path need not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    missing_segments = []
    if hadoop_path.toUri().getScheme() != "viewfs":
        return hadoop_path.toString()
    while not fs.exists(hadoop_path):
        missing_segments.insert(0, hadoop_path.getName())
        hadoop_path = hadoop_path.getParent()
    return join(fs.resolvePath(hadoop_path).toString(), *missing_segments)


def settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop properties under `prefix`, with the prefix stripped from the keys."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )


def check_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise `ConfigError` if overwriting the `target` directory would delete `source`."""
    if _is_subpath(spark, source, target):
        raise ConfigError(f"writing to {target} would erase {source}")


def check_not_nested(spark: SparkSession, source: str, target: str) -> None:
    """Run `check_no_overlap`, and also reject a `target` inside the `source` directory."""
    check_no_overlap(spark, source, target)
    if _is_subpath(spark, target, source):
        raise ConfigError(f"writing to {target} would damage {source}")


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a scanned file's percent-encoded `uri` to a decoded path relative to `folder`.

    If `folder` is itself a file, the result is its file name.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth() - fs.isFile(hadoop_path)
    encoded = regexp_replace(uri, rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_encoded_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the URIs that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted and relative to `folder`."""
    depth = pattern.count("/") + 1
    uris = matches(spark, join(literal(folder), pattern))
    return sorted("/".join(uri.split("/")[-depth:]) for uri in uris)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern, without fetching the names from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_chunks(spark, path, [text.encode()])


def write_chunks(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(bytearray(chunk))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    try:
        move(spark, temp_path, path)
    except OSError:
        delete(spark, temp_path)
        raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        error_cls = FileExistsError if fs.exists(target_path) else OSError
        raise error_cls(f"could not move {source} to {target}")


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on paths created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
