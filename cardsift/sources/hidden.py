"""Let Spark read hidden files, whose names start with '_' or '.'.

Spark's readers skip these files even when they are listed explicitly, and no option overrides that.
Each file is therefore given a non-hidden alias in a Hadoop ViewFs mount table, which is passed as
reader options. Nothing is copied or renamed, and the file is split across tasks like any other.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring_index, unhex, when

from cardsift.sources import storage

_MOUNT_TABLE_PREFIX = "cardsift-hidden-"


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def create_path_aliases(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return non-hidden alias paths for files in `directory`, and the reader options to mount them."""
    uri_by_alias = {
        name.encode().hex(): storage.to_encoded_uri(
            spark, storage.join(directory, name)
        )
        for name in file_names
    }
    # Hadoop caches mount tables by name, so each set of files needs a distinct table name.
    mount_table = (
        _MOUNT_TABLE_PREFIX
        + sha256(" ".join(uri_by_alias.values()).encode()).hexdigest()[:32]
    )
    reader_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
        for alias, uri in uri_by_alias.items()
    }
    return [f"viewfs://{mount_table}/{alias}" for alias in uri_by_alias], reader_options


def resolve_alias_name(path: Column) -> Column:
    """Decode the original file name from an alias path, or return null for any other path."""
    name = unhex(substring_index(path, "/", -1)).cast("string")
    return when(path.startswith(f"viewfs://{_MOUNT_TABLE_PREFIX}"), name)
