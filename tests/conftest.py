from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsift.config import Rules, Schema, load_rules, load_schema
from cardsift.sources.datasets import VersionedDataset, Version
from cardsift.sources.tables import ALL_TABLES
from tests import awkward
from tests.support import (
    add_parquet_file,
    with_read_counter,
    session_setting,
    start_session,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def rules() -> Rules:
    return load_rules()


@pytest.fixture(scope="session")
def schema() -> Schema:
    return load_schema()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        add_parquet_file(table, data_dir, [])
    return str(data_dir)


@pytest.fixture
def layered_reads(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], int]:
    """Return a function that counts rows read so far from a layered table, by directory name."""
    original_scan = VersionedDataset.scan
    counters = defaultdict(list)

    def scan_with_counter(dataset: VersionedDataset, version: Version) -> DataFrame:
        df = original_scan(dataset, version)
        if "layers" in version.notes:
            df, counter = with_read_counter(df)
            counters[Path(dataset.path).name].append(counter)
        return df

    monkeypatch.setattr(VersionedDataset, "scan", scan_with_counter)
    return lambda dir_name: sum(counter.value for counter in counters[dir_name])


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, since most production tables are too large for them."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
