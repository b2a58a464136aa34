"""Rule-based quality filtering for documents and their hosts.

Text metrics are computed for each document and checked against thresholds, then failures are
aggregated per host. If a host very likely fails most of the time, all of its documents are dropped,
since those that pass the rules are rarely any better. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from cardsift.llm import priors
from cardsift.llm.expressions import WORD_PATTERN, let, text_or_empty, words
from cardsift.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "rules_failed",
    "host_failure_rate",
    "host_rejected",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two fields define the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.4
    max_dup_lines_per_word: float = 0.2
    max_mean_word_length: float = 40.0
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        n_words = col("n_words")
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_lines_per_word * n_words)
            | (col("word_chars") > self.max_mean_word_length * n_words)
        )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the `carry` columns, `METRIC_COLUMNS` and `VERDICT_COLUMNS` for each input row.

    A document is `kept` if it passes every rule and its host is not rejected. Null text is treated
    as empty and fails. Documents with a null host are evaluated on the document rules alone.
    Duplicate rows are each counted and get the same verdict. Text is never truncated. Other columns
    are ignored, and empty input gives an empty result.
    """
    evaluated = _apply_quality_rules(docs, struct(*carry), rules, text_col, host_col)
    return evaluated.select("carried.*", *METRIC_COLUMNS, *VERDICT_COLUMNS)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, preserving all columns regardless of name."""
    return (
        _apply_quality_rules(docs, struct("*"), rules, text_col, host_col)
        .filter("kept")
        .select("carried.*")
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's smoothed `rate` and `rejected` flag from `host` and `rules_failed`.

    A host is rejected only if the lower bound of its rate exceeds `max_failure_rate`, so a small
    host is not rejected over a few bad documents.
    """
    aggs = (count("*").alias("trials"), count_if("rules_failed").alias("failures"))
    hosts = materialize(
        rule_results.filter(col("host").isNotNull()).groupBy("host").agg(*aggs)
    )
    hosts = hosts.withColumn("prior_rate", lit(priors.compute_overall_rate(hosts)))
    posterior = priors.with_posterior(hosts, priors.fit_prior_strength(hosts))
    return posterior.withColumn("rejected", col("lower_bound") > max_failure_rate)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `METRIC_COLUMNS` for a non-null text column."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))

    def build_metrics(word_array: Column) -> Column:
        values = (
            size(word_array),
            length(concat_ws("", word_array)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            n_dup_lines,
            _count_words_in_repeated_windows(word_array),
        )
        return struct(
            *(v.cast("bigint").alias(name) for name, v in zip(METRIC_COLUMNS, values))
        )

    return let(words(text), build_metrics)


def _apply_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: QualityRules,
    text_col: str,
    host_col: str,
) -> DataFrame:
    metrics = docs.select(
        passthrough.alias("carried"),
        col(host_col).alias("host"),
        inline(array(compute_text_metrics(text_or_empty(text_col)))),
    )
    rule_results = materialize(metrics).withColumns(
        {"base_failed": rules.base_failed(), "rules_failed": rules.any_failed()}
    )
    host_verdicts = evaluate_hosts(rule_results, rules.max_host_failure_rate)
    hosts = host_verdicts.select(
        "host", col("rate").alias("host_failure_rate"), "rejected"
    )
    is_rejected = coalesce("rejected", lit(False))
    return rule_results.join(hosts, "host", "left").withColumns(
        {"host_rejected": is_rejected, "kept": ~col("rules_failed") & ~is_rejected}
    )


def _count_words_in_repeated_windows(word_array: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Each window is packed into a bigint (hash in the high bits, position in the low bits), so a cheap
    sort finds candidate duplicates. Only candidates are compared as text. Runs in O(n log n) for
    any input.
    """

    def get_window(start: Column) -> list[Column]:
        return [get(word_array, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_window(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*get_window(start)).cast("bigint"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, n: acc + n
        )

    first_words = F.slice(
        word_array, 1, greatest(size(word_array) - WINDOW_WORDS + 1, lit(0))
    )
    candidates = _filter_duplicate_items(
        transform(first_words, pack_window), lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_items(
        transform(candidates, unpack_window), lambda window: window["text"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(get(sorted_items, index + 1)))
            | (key(item) == key(get(sorted_items, index - 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
