import random
from collections import Counter

from cardsift.llm import quality
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, get_executed_plan


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "b\r\n", "#", "\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(200)),
    ]
    texts.append(" ".join(make_random_words(rng, 200_000, vocabulary=20)))
    actual = quality.evaluate_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        actual.select("doc_id", *quality.METRIC_COLUMNS, "base_failed"), expected
    )
    assert "Python" not in get_executed_plan(actual)


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{n}" for n in range(45)]
    texts = [words[:9], words[:10], words + words[:5], words[:44] + words[:5]]
    actual = quality.evaluate_documents(documents(spark, map(" ".join, texts)))
    assert_same_rows(
        actual.select("doc_id", "kept"), enumerate([False, True, True, False])
    )


def test_rejects_host_only_on_strong_evidence(spark):
    valid_text = " ".join(f"w{n}" for n in range(20))
    counts_by_source = {
        "farm": (90, 10),
        "unlucky": (2, 1),
        None: (50, 1),
        **{f"s{n}": (5, 45) for n in range(8)},
    }
    rows = [
        (None, text, source)
        for source, (n_failed, n_passed) in counts_by_source.items()
        for text in ["### junk"] * n_failed + [valid_text] * n_passed
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    expected = [
        (source, n_passed)
        for source, (_, n_passed) in counts_by_source.items()
        if source != "farm"
    ]
    assert_same_rows(filtered.groupBy("source").count(), expected)

    rates = plain.posterior_rates(
        [((source,), text != valid_text) for _, text, source in rows if source]
    )
    evaluated = (
        quality.evaluate_documents(docs, carry=["source"])
        .dropna()
        .dropDuplicates(["source"])
    )
    assert_same_rows(
        evaluated.select("source", "host_failure_rate", "host_rejected"),
        [(source, rate, bound > 0.5) for (source,), (rate, bound) in rates.items()],
    )


def test_handles_empty_input(spark):
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()
