"""SHA-256 row fingerprints for detecting duplicates without shuffling every column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, sha2, struct, to_json, unhex

from cardsift.functions.parsing import column

# Serialize timestamps at full precision, and in UTC to avoid ambiguous daylight saving times.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def text_fingerprint(col_names: Sequence[str]) -> Column:
    """Hash the given raw string columns, treating null and the empty string as equal."""
    return _sha256_digest(
        array(*(coalesce(column(name), lit("")) for name in col_names))
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Hash all columns of `df`, of any type, so that equal rows get the same fingerprint."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = (
        column(name) + 0.0 if dtype in ("double", "float") else column(name)
        for name, dtype in df.dtypes
    )
    return _sha256_digest(
        struct(*(value.alias(str(i)) for i, value in enumerate(values)))
    )


def _sha256_digest(content: Column) -> Column:
    return unhex(sha2(to_json(content, _LOSSLESS_JSON_OPTIONS), 256)).alias(
        "fingerprint"
    )
