"""Match URLs against a table of `verdict`, `host` and `path` rules using equi-joins.

Each page is first joined to the host suffixes that have rules, along with the lengths of those
rules' paths. Its own path is then truncated to each length and used as a join key, so the cost per
page does not depend on the number of rules.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from cardsift.llm.expressions import ascii_lower
from cardsift.llm.urls.addresses import explode_suffixes
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small collection of rules defined in code."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def read_rules(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read a file with one 'example.org' or 'example.org/path' rule per line.

    '#' starts a comment. A rule without a path covers the whole host.
    """
    host, path_prefix = (
        regexp_extract("value", r"^\s*([^\s/#]*)([^\s#]*)", group) for group in (1, 2)
    )
    lines = spark.read.text(path).filter(host != "")
    return lines.select(
        lit(verdict).alias("verdict"), host.alias("host"), path_prefix.alias("path")
    )


def match_longest_rules(
    urls: DataFrame, hosts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct `host` and `path`.

    `hosts` contains the distinct hosts of `urls`. Block takes precedence on a tie, and unmatched
    URLs are omitted. Rules with a null host or path are ignored, and an unknown verdict raises an
    error.
    """
    verdict = col("verdict")
    verdict_error = raise_error(f"a rule must {ALLOW} or {BLOCK}")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    rule_keys = ascii_lower(col("host")).alias("tail"), col("path").alias("start")
    deduped_rules = rules.dropna(subset=["host", "path"]).groupBy(*rule_keys)
    deduped_rules = materialize(
        deduped_rules.agg(F.max(validated_verdict).alias("verdict"))
    )

    path_lengths = deduped_rules.groupBy("tail").agg(
        collect_set(F.length("start")).alias("lengths")
    )
    matched_hosts = lookup_join(
        explode_suffixes(hosts, col("host"), deduped_rules),
        path_lengths,
        ["tail"],
        "inner",
    )
    sites_by_host = matched_hosts.groupBy("host").agg(
        collect_list(struct("tail", "lengths")).alias("sites")
    )
    length = col("length")
    candidates = (
        lookup_join(
            urls.select("host", "path"), materialize(sites_by_host), ["host"], "inner"
        )
        .select("host", "path", inline("sites"))
        .select("host", "path", "tail", explode("lengths").alias("length"))
        .filter(length <= F.length("path"))
        .withColumn("start", left("path", length))
    )
    rule = concat("tail", "start").alias("rule")
    longest_match = F.max(struct(F.length(rule), verdict, rule)).alias("best")
    matches_by_url = lookup_join(
        candidates, deduped_rules, ["tail", "start"], "inner"
    ).groupBy("host", "path")
    return materialize(
        matches_by_url.agg(longest_match).select(
            "host", "path", "best.rule", "best.verdict"
        )
    )
