"""Tests for Python task access to session-configured storage. All keys and hosts are fake."""

import uuid
from collections.abc import Callable, Iterator

import pytest

from cardsift.sources import storage
from cardsift.sources.direct import locate, resolve_arrow_path
from tests.support import mount_directory


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, dict[str, str]], None]]:
    config_keys = []

    def set_options(prefix: str, options: dict[str, str]) -> None:
        for key, value in options.items():
            config_keys.append(prefix + key)
            spark.conf.set(prefix + key, value)

    yield set_options
    for key in config_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", ["plain", "not/there yet/100% #1?"])
def test_hadoop_reads_file_written_by_arrow_under_mount(spark, tmp_path, name):
    dir_uri = storage.join(mount_directory(spark, tmp_path), name)
    fs, path = resolve_arrow_path(*locate(spark, dir_uri))
    assert path == str(tmp_path / name)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/note") as file:
        file.write(b"found")
    assert storage.read_text(spark, storage.join(dir_uri, "note")) == "found"


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_local_path_resolves_with_or_without_file_scheme(spark, tmp_path, prefix):
    uri = f"{prefix}{tmp_path}/a b%20c"
    assert (
        resolve_arrow_path(uri)[1]
        == resolve_arrow_path(*locate(spark, uri))[1]
        == str(tmp_path / "a b%20c")
    )


def test_bucket_config_overrides_global_config(spark, configure, monkeypatch):
    # Hadoop's object store connectors are not bundled with Spark.
    monkeypatch.setattr(storage, "unmounted", lambda _, path: path)
    configure(
        "fs.s3a.",
        {"access.key": "id", "secret.key": "all", "endpoint.region": "eu-west-1"},
    )
    bucket_config = {
        "secret.key": "own",
        "endpoint": "store.invalid:9000",
        "path.style.access": "TRUE",
    }
    configure(
        "fs.s3a.bucket.cards.", bucket_config | {"connection.ssl.enabled": "false"}
    )
    anonymous_provider = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
    configure("fs.s3a.bucket.open.", {"aws.credentials.provider": anonymous_provider})

    global_options = {"access_key": "id", "secret_key": "all", "region": "eu-west-1"}
    assert locate(spark, "s3a://other/x")[1] == global_options
    assert locate(spark, "s3a://open/x")[1] == {
        "anonymous": True,
        "region": "eu-west-1",
    }
    uri, fs_options = locate(spark, "s3a://cards/day 1/")
    assert fs_options == global_options | {
        "secret_key": "own",
        "endpoint_override": "store.invalid:9000",
        "force_virtual_addressing": False,
        "scheme": "http",
    }
    fs, path = resolve_arrow_path(uri, fs_options)
    assert (fs.type_name, fs.region, path) == ("s3", "eu-west-1", "cards/day 1")


def test_azure_key_is_scoped_to_its_account(spark, configure, monkeypatch):
    monkeypatch.setattr(storage, "unmounted", lambda _, path: path)
    key = uuid.uuid4().hex
    configure("fs.azure.account.key.", {"bank.dfs.core.windows.net": key})
    assert locate(spark, "abfss://cards@other.dfs.core.windows.net/x")[1] == {}
    uri, fs_options = locate(spark, "abfss://cards@bank.dfs.core.windows.net/day 1")
    fs, path = resolve_arrow_path(uri, fs_options)
    assert (fs_options, fs.type_name, path) == (
        {"account_key": key},
        "abfs",
        "cards/day 1",
    )
