"""Helpers for parsing URLs and hostnames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    transform,
)

from cardsift.llm.expressions import ascii_lower

URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased `host` and the `path`. Both are empty if the URL has no `://`."""
    host, path = (regexp_extract(url, URL_PATTERN, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def label_count(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def explode_suffixes(df: DataFrame, host: Column, lookup_df: DataFrame) -> DataFrame:
    """Explode `df` to one row per suffix of `host`, such as 'org' and 'example.org'.

    The suffix is added as `tail`, the join key for `lookup_df`. Suffixes with more labels than any
    in `lookup_df` cannot match, so they are not generated.
    """
    max_labels = lookup_df.agg(F.max(label_count(col("tail")))).first()[0] or 1
    label_counts = sequence(lit(1), least(label_count(host), lit(max_labels)))
    return df.withColumn(
        "tail", explode(transform(label_counts, lambda n: last_labels(host, n)))
    )
