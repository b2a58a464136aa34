"""Resolve public suffixes, under which unrelated parties can register domains.

A suffix table has a `suffix` column in Public Suffix List syntax: 'com.sg' is a plain suffix,
'*.ck' is a wildcard for every name directly under 'ck', and '!www.ck' is an exception to it.
"""

from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from cardsift.llm.expressions import ascii_lower
from cardsift.llm.urls.addresses import label_count, last_labels, explode_suffixes
from cardsift.operators.joins import lookup_join
from cardsift.operators.shapes import labels
from cardsift.sources.workspace import materialize

IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"

# Common second-level labels under country-code TLDs, and suffixes that don't follow that pattern.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
OTHER_SUFFIXES = (
    "*.ck",
    "!www.ck",
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
)


def common_suffixes(spark: SparkSession) -> DataFrame:
    """Build an approximate fallback suffix list from common second-level labels of every ccTLD."""
    country_suffixes = labels(
        spark, "suffix", [f"{label}." for label in SECOND_LEVEL_LABELS]
    )
    for _ in range(2):
        with_letter = country_suffixes.withColumn(
            "letter", explode(lit(list(ascii_lowercase)))
        )
        country_suffixes = with_letter.select(
            concat("suffix", "letter").alias("suffix")
        )
    return country_suffixes.union(labels(spark, "suffix", OTHER_SUFFIXES))


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one suffix per line, in which '//' starts a comment."""
    suffix = regexp_extract("value", r"^\s*([^\s/]*)", 1).alias("suffix")
    return spark.read.text(path).select(suffix).filter(col("suffix") != "")


def with_domains(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the public `suffix` and registered `domain` to distinct rows with a `host` column.

    A matching exception rule takes precedence. Otherwise the longest matching suffix applies,
    defaulting to the top-level domain. User info, ports and a trailing dot are ignored. A host that
    is itself a suffix or an IP address is its own domain.
    """
    pattern = ascii_lower(col("suffix"))
    suffix_rules = suffixes.groupBy(
        regexp_replace(pattern, r"^(!|\*\.)", "").alias("tail")
    ).agg(
        bool_or(~pattern.rlike(r"^[!*]")).alias("is_suffix"),
        bool_or(pattern.startswith("*.")).alias("has_wildcard"),
        bool_or(pattern.startswith("!")).alias("is_exception"),
    )
    suffix_rules = materialize(suffix_rules)
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    n_labels = label_count(col("tail"))
    matches_wildcard = col("has_wildcard") & (label_count(hostname) > n_labels)
    suffix_length = coalesce(
        F.max(when(col("is_exception"), n_labels - 1)),
        F.max(when(matches_wildcard, n_labels + 1).when(col("is_suffix"), n_labels)),
        lit(1),
    )
    matched = lookup_join(
        explode_suffixes(hosts, hostname, suffix_rules), suffix_rules, ["tail"]
    )
    with_length = matched.groupBy(*hosts.columns).agg(suffix_length.alias("length"))
    is_ip = hostname.rlike(IP_ADDRESS_PATTERN)
    return with_length.select(
        *hosts.columns,
        when(is_ip, "").otherwise(last_labels(hostname, col("length"))).alias("suffix"),
        when(is_ip, hostname)
        .otherwise(last_labels(hostname, col("length") + 1))
        .alias("domain"),
    )
