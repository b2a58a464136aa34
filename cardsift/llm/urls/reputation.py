"""Allow or block pages by URL, applying explicit rules first and then host reputation.

Reputation is estimated from labelled pages with hierarchical shrinkage. A host with few labels is
shrunk towards the rest of its registered domain, the domain towards the rest of its public suffix,
and the suffix towards all other pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from cardsift.llm import priors
from cardsift.llm.expressions import text_or_empty
from cardsift.llm.urls.addresses import split_url
from cardsift.llm.urls.rules import ALLOW, BLOCK, match_longest_rules
from cardsift.llm.urls.suffixes import common_suffixes, with_domains
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize, only_result

LEVELS = ("suffix", "domain", "host")


@only_result
def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | None = None,
    max_failure_rate: float = 0.5,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the host's reputation: its registered
    `domain`, the `rate` of bad pages and that rate's `lower_bound`. `outcomes` has the `url` of
    labelled pages and a boolean `bad`; rows with a null label are ignored, and duplicates are
    counted separately. `rules` and `suffixes` can be any size. The longest matching rule applies,
    and block takes precedence on a tie. If no rule matches, a page is blocked when the lower bound
    exceeds `max_failure_rate`.

    A URL that is null or has no `://` gets an empty host and path, has no reputation and is
    allowed. URLs are never truncated. Other columns are ignored, and empty `pages` gives an empty
    result.
    """
    parsed_urls = materialize(pages.select("page_id", *split_url(text_or_empty("url"))))
    reputation_cols = ("domain", "rate", "lower_bound")
    hosts = host_reputation(parsed_urls, outcomes, suffixes).select(
        "host", *reputation_cols
    )
    with_rules = parsed_urls.withColumns(
        dict.fromkeys(("rule", "verdict"), lit(None).cast("string"))
    )
    if rules is not None:
        rule_matches = match_longest_rules(parsed_urls, hosts.select("host"), rules)
        with_rules = lookup_join(parsed_urls, rule_matches, ["host", "path"])
    reputation_verdict = when(col("lower_bound") > max_failure_rate, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("verdict", reputation_verdict).alias("verdict")
    output_cols = "page_id", "host", "path", "rule", verdict, *reputation_cols
    return lookup_join(with_rules, hosts, ["host"]).select(*output_cols)


@only_result
def host_reputation(
    hosts: DataFrame, outcomes: DataFrame, suffixes: DataFrame | None = None
) -> DataFrame:
    """Estimate the posterior bad-page `rate` and its `lower_bound` for each `host` in either input.

    A group's prior is its parent's posterior excluding the group's own pages, which avoids double
    counting. The prior strength is fitted separately for each level.
    """
    suffixes = common_suffixes(hosts.sparkSession) if suffixes is None else suffixes
    labelled = outcomes.select(split_url(text_or_empty("url"))[0], "bad")
    all_hosts = labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
    count_aggs = (count("bad").alias("trials"), count_if("bad").alias("failures"))
    host_counts = materialize(
        all_hosts.filter(col("host") != "").groupBy("host").agg(*count_aggs)
    )
    hierarchy = materialize(with_domains(host_counts, suffixes))

    groups = _aggregate_totals(hierarchy, LEVELS[:1]).withColumn(
        "prior_rate", lit(priors.compute_overall_rate(hierarchy))
    )
    strength = priors.fit_prior_strength(groups)
    for depth in range(1, len(LEVELS)):
        children = _aggregate_totals(hierarchy, LEVELS[: depth + 1])
        groups = materialize(_with_prior(children, groups, LEVELS[:depth], strength))
        strength = priors.fit_prior_strength(groups)
    return priors.with_posterior(groups, strength)


def _aggregate_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("trials", "failures"))
    )


def _with_prior(
    children: DataFrame, parents: DataFrame, keys: Sequence[str], strength: float
) -> DataFrame:
    parent = struct("trials", "failures", "prior_rate").alias("parent")
    prior = priors.posterior_rate(
        col("parent.failures") - col("failures"),
        col("parent.trials") - col("trials"),
        col("parent.prior_rate"),
        strength,
    )
    joined = lookup_join(children, parents.select(*keys, parent), keys, "inner")
    return joined.withColumn("prior_rate", prior).drop("parent")
