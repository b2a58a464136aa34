"""Direct file access from Python tasks, for cases that Spark's built-in readers do not support.

Python tasks cannot use the Hadoop FileSystem API. `locate` therefore resolves a path and its
storage options from the session, and `resolve_arrow_path` builds the equivalent Arrow file system.
Paths resolve identically in both, and endpoints and credentials are configured once. If the
session has no credentials, Arrow falls back to those in the executor's environment.
"""

from collections.abc import Mapping

from pyarrow import fs
from pyspark.sql import SparkSession

from cardsift.sources import storage

FileSystemOptions = Mapping[str, str | bool]

_S3_SCHEMES = ("s3", "s3a")
_AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")

# Maps Hadoop config keys under `fs.s3a.` to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def locate(spark: SparkSession, path: str) -> tuple[str, FileSystemOptions]:
    """Return the URI and options to pass to `resolve_arrow_path`. The result may contain secrets."""
    uri = storage.unmounted(spark, path)
    scheme, authority, _ = _split_uri(uri)
    if scheme in _S3_SCHEMES:
        return uri, _get_s3_options(spark, authority)
    if scheme in _AZURE_SCHEMES:
        account_key = storage.settings(spark, "fs.azure.account.key.").get(
            authority.partition("@")[2]
        )
        return uri, {"account_key": account_key} if account_key else {}
    return uri, {}


def resolve_arrow_path(
    uri: str, storage_options: FileSystemOptions | None = None
) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, authority, path = _split_uri(uri)
    options = dict(storage_options or {})
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in _S3_SCHEMES:
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(authority)
        return fs.S3FileSystem(**options), (authority + path).rstrip("/")
    if scheme in _AZURE_SCHEMES:
        container, _, host = authority.partition("@")
        return fs.AzureFileSystem(host.partition(".")[0], **options), (
            container + path
        ).rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root.rstrip("/") + path


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path. Unlike in a URL, `?`, `#` and `%` are literal."""
    if uri.startswith("/"):
        return "file", "", uri
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    )
    return scheme, authority, "/" + path.lstrip("/")


def _get_s3_options(spark: SparkSession, bucket: str) -> FileSystemOptions:
    """Convert S3A settings to Arrow options. As in Hadoop, per-bucket settings override global ones."""
    s3a_conf = storage.settings(spark, "fs.s3a.") | storage.settings(
        spark, f"fs.s3a.bucket.{bucket}."
    )
    options = {
        option: s3a_conf[conf_key]
        for conf_key, option in _S3_OPTIONS.items()
        if s3a_conf.get(conf_key)
    }
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = (
            s3a_conf.get("path.style.access", "").lower() != "true"
        )
    if s3a_conf.get("connection.ssl.enabled", "").lower() == "false":
        options["scheme"] = "http"
    first_provider = (
        s3a_conf.get("aws.credentials.provider", "").partition(",")[0].strip()
    )
    if first_provider.endswith(".AnonymousAWSCredentialsProvider"):
        for option in ("access_key", "secret_key", "session_token"):
            options.pop(option, None)
        options["anonymous"] = True
    return options
