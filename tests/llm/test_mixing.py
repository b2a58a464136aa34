import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from cardsift.llm import mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, words_by_source):
    """Build a corpus of ten-word documents with the given word count per source."""
    sources = [
        source
        for source, n_words in words_by_source.items()
        for _ in range(n_words // 10)
    ]
    return make_df(
        spark, SCHEMA, [(n, "w " * 10, source) for n, source in enumerate(sources)]
    )


def make_skewed_corpus(spark, large_source_size):
    """Build a corpus with a single ten-word document in one source and three large sources.

    Each large source contains `large_source_size` words.
    """
    texts = [
        ("w " * 1000, source)
        for source in "abc"
        for _ in range(large_source_size // 1000)
    ]
    return make_df(
        spark,
        SCHEMA,
        [(n, *row) for n, row in enumerate([("w " * 10, "tiny"), *texts])],
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, no_broadcast):
    sizes = {"B": 20, "a": 100, "b": 1000, "é": 500, None: 380}
    sampled = mixing.plan_mix(make_corpus(spark, sizes), (5, 2, 1)).taken()
    actual = sampled.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    targets = {"B": 60.0, "a": 300.0, "b": 205.0, "é": 1025.0, None: 410.0}
    assert_same_rows(
        actual,
        [
            (name, sizes[name], target, round(target))
            for name, target in targets.items()
        ],
    )
    assert sampled.filter("taken > 3 * size").isEmpty()


def test_allocates_shard_blocks_by_highest_quotient(spark):
    weights = {"a": 53, "b": 24, "c": 24, "d": 2}
    docs = make_corpus(spark, dict.fromkeys("abcde", 1000))
    mix = mixing.plan_mix(docs, weights, blocks_per_source=10, blocks_per_shard=7)
    targets = {"a": 2573, "b": 1165, "c": 1165, "d": 97}
    allocated = Counter()
    quotas = Counter()
    lengths = []
    for position in range(51):
        source = max(
            weights, key=lambda name: weights[name] / (2 * allocated[name] + 1)
        )
        lengths.append((position, min(100, targets[source] - 100 * allocated[source])))
        allocated[source] += 1
        quotas[position // 7, source] += 1
    assert mix.block_size == 100
    assert_same_rows(mix.quotas(), [(*key, blocks) for key, blocks in quotas.items()])
    assert_same_rows(mix.spans().groupBy("position").sum("n_words"), lengths)
    assert_same_rows(
        mix.taken().groupBy("source").sum("taken"), [*targets.items(), ("e", 0)]
    )


def test_divisor_method_determines_shard_assignment(spark):
    rng, outcomes = random.Random(0), []
    texts = ["w " * rng.randrange(1, 40) for _ in range(60)]
    docs = documents(spark, texts, "abc")
    for divisor in (mixing.sainte_lague, lambda n_blocks: n_blocks + 1):
        mix = mixing.plan_mix(
            docs, (5, 2, 1), blocks_per_source=8, blocks_per_shard=5, divisor=divisor
        )
        streams, targets = defaultdict(list), {}
        for row in mix.documents.orderBy("start").collect():
            streams[row.source] += [row.doc_id] * len(texts[row.doc_id].split())
            targets[row.source] = row.target
        remaining = {
            source: (streams[source] * 3)[: round(targets[source])] for source in "abc"
        }
        allocated, shards = Counter(), defaultdict(list)
        while active_sources := [source for source in "abc" if remaining[source]]:
            selected = max(
                active_sources,
                key=lambda source: targets[source] / divisor(allocated[source]),
            )
            for doc_id in remaining[selected][: mix.block_size]:
                shards[doc_id].append(allocated.total() // 5)
            remaining[selected], allocated[selected] = (
                remaining[selected][mix.block_size :],
                allocated[selected] + 1,
            )
        expected = [
            (n, len(shards[n]), min(shards[n], default=None)) for n in range(len(texts))
        ]
        assert_same_rows(mix.taken().select("doc_id", "taken", "shard"), expected)
        first_shard_counts = [(n, shards[n].count(0)) for n in range(len(texts))]
        assert_same_rows(
            mix.first_shards(1).taken().select("doc_id", "taken"), first_shard_counts
        )
        outcomes.append((expected, first_shard_counts))
    assert all(a != b for a, b in zip(*outcomes))


def test_mix_maintains_target_weights_throughout_output(spark):
    docs = make_corpus(spark, {"a": 3000, "b": 1000})
    docs = docs.union(docs.filter("doc_id = 7"))
    options = {"blocks_per_source": 200, "blocks_per_shard": 8}
    mixed = mixing.mix_documents(
        docs, {"a": 301, "b": 100}, with_places=True, **options
    ).collect()
    assert sorted(row.doc_id for row in mixed) == sorted([*range(400), 7])
    assert [row.shard for row in mixed] == sorted(row.position // 8 for row in mixed)
    running_b_counts = accumulate(row.source == "b" for row in mixed)
    assert (
        max(abs(count - n_rows / 4) for n_rows, count in enumerate(running_b_counts, 1))
        < 3
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(200) for _ in range(150))]
    docs = documents(spark, texts, ("a", "a", "b", None))
    baseline = collect_rows(mixing.plan_mix(docs, (5, 2, 1)).taken())
    assert_same_rows(mixing.plan_mix(docs.repartition(7), (5, 2, 1)).taken(), baseline)
    assert set(collect_rows(mixing.plan_mix(docs, (5, 2, 1), seed=1).taken())) != set(
        baseline
    )
    word_counts = defaultdict(int)
    for _, _, _, target, n_sampled, source, *_ in baseline:
        word_counts[source, target] += n_sampled
    assert all(
        n_sampled == pytest.approx(target, abs=6)
        for (_, target), n_sampled in word_counts.items()
    )


def test_upsamples_and_downsamples_whole_documents(spark):
    null_docs = make_df(
        spark, SCHEMA, [(None, "w " * 10, "a"), (None, "w " * 10, "a"), (99, None, "a")]
    )
    docs = with_conflicting_columns(
        make_corpus(spark, {"a": 80, "b": 200}).union(null_docs)
    )
    mixed = mixing.mix_documents(docs, {"a": 2, "b": 1})
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.groupBy("source").count(), [("a", 20), ("b", 10)])


def test_handles_extreme_source_skew(spark, no_broadcast):
    docs = make_skewed_corpus(spark, 100_000)
    actual = mixing.plan_mix(docs, (1,)).taken().groupBy("source").sum("taken")
    assert_same_rows(actual, [("tiny", 30), *((name, 99_993) for name in "abc")])
    mixed = mixing.mix_documents(docs, (1,)).groupBy("source").count()
    assert_same_rows(mixed, [("tiny", 3), *((name, 100) for name in "abc")])


def test_block_size_is_capped_for_large_corpora(spark):
    mix = mixing.plan_mix(make_skewed_corpus(spark, 3_000_000), (1,))
    blocks = mix.spans().groupBy("position").agg(F.sum("n_words").alias("length"))
    assert mix.block_size == 2048
    assert_same_rows(
        blocks.groupBy("length").count(), [(2048, 3 * 1464), (1721, 3), (30, 1)]
    )


def test_blocks_generated_across_tasks_have_no_gaps_or_duplicates(spark):
    mix = mixing.plan_mix(make_skewed_corpus(spark, 70_000), {"a": 1}, max_block_size=1)
    positions = mix.spans().agg(
        count_distinct("position"), F.max("position"), F.sum("n_words")
    )
    assert_same_rows(positions, [(210_000, 209_999, 210_000)])


def test_excludes_only_zero_weight_sources(spark):
    docs = make_corpus(spark, dict.fromkeys("abcd", 100))
    weights = {"a": 1, "b": 1, "c": 0.0001}
    actual = mixing.plan_mix(docs, weights).taken().groupBy("source").sum("taken")
    assert_same_rows(actual, [("a", 200), ("b", 200), ("c", 1), ("d", 0)])
    mixed = mixing.mix_documents(docs, weights).groupBy("source").count()
    assert_same_rows(mixed, [("a", 20), ("b", 20), ("c", 1)])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    sampled = mixing.plan_mix(documents(spark, texts), (1,)).taken()
    assert_same_rows(
        sampled, [(n, 0, 0, 0.0, 0, "site", None, None) for n in range(len(texts))]
    )
