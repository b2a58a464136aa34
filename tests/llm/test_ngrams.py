import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsift.llm import ngrams, queries
from cardsift.llm.hashing import hash_words
from cardsift.llm.ngrams import bloom
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir


@given(
    st.lists(
        st.none()
        | st.text("aAbé \t\n\x0b\x00\x1c", max_size=60)
        | st.text("ab", max_size=50)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts, pa.string()))
    words_per_text = [split_words(text, lower=True) for text in texts]
    assert counts.tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_count_store_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, unseen = np.sort(rng.integers(0, 2**64, (2, 50_000), np.uint64))
    counts = np.minimum(rng.zipf(1.7, len(keys)), 10**9)
    store = bloom.CountStore.of(bloom.build_shard(0, keys, counts), 1)
    errors = store.levels(keys) - bloom.quantise_counts(counts)
    assert (
        errors.min() == 0
        and errors.mean() < 0.01
        and store.levels(unseen).mean() < 0.01
    )
    assert (
        np.abs(
            np.log(
                bloom.ESTIMATED_COUNT_BY_LEVEL[bloom.quantise_counts(counts)] / counts
            )
        ).max()
        < 0.21
    )


@pytest.mark.parametrize("order", [1, 3])
def test_base_scores_are_exact_and_broadcast_does_not_change_results(spark, order):
    rng = random.Random(0)
    training = [
        *EDGE_CASE_TEXTS[:8] * 2,
        *(" ".join(make_random_words(rng, 50, 300)) for _ in range(60)),
    ]
    texts = [*EDGE_CASE_TEXTS, *training[-5:], "W1 w2 unseen"]
    model = ngrams.train_model(
        documents(spark, training), order, text_bytes_per_shard=700
    )
    docs = with_conflicting_columns(documents(spark, texts))
    scores = ngrams.score_documents(docs, model)

    counts = Counter(
        token for text in training for token in (*split_words(text, True), None)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in (*split_words(text, True), None)]
        base_score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert (model.n_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    assert_same_rows(scores.drop("score"), expected)
    assert_same_rows(
        ngrams.score_documents(docs, model, broadcast_bytes=0), collect_rows(scores)
    )


def test_scores_match_reference_with_quantised_counts(spark):
    def get_bigrams(text):
        words = split_words(text, lower=True)
        return list(zip(["<start>", *words], [*words, "<end>"]))

    def quantise(count):
        return float(bloom.ESTIMATED_COUNT_BY_LEVEL[bloom.quantise_counts(count)])

    rng = random.Random(1)
    texts = [
        " ".join(make_random_words(rng, rng.randrange(6), vocabulary=12))
        for _ in range(600)
    ]
    bigrams = Counter(pair for text in texts[:400] for pair in get_bigrams(text))
    unigrams = Counter(token for _, token in bigrams.elements())
    expected = np.zeros(len(texts))
    for doc_id, text in enumerate(texts):
        for prev_token, token in get_bigrams(text):
            token_count = quantise(unigrams[token])
            context_count = quantise(unigrams.get(prev_token, 400))
            unigram_prob = (token_count + 0.5) / (
                unigrams.total() + 0.5 * (len(unigrams) + 1)
            )
            bigram_prob = (
                min(quantise(bigrams[prev_token, token]), token_count, context_count)
                / context_count
            )
            weight = 0.5 * context_count / (context_count + 200)
            expected[doc_id] += math.log10(
                (1 - weight) * unigram_prob + weight * bigram_prob
            )
    model = ngrams.train_model(documents(spark, texts[:400]), order=2)
    scored = ngrams.score_documents(documents(spark, texts), model).select(
        "doc_id", "score"
    )
    errors = np.abs([score for _, score in sorted(collect_rows(scored))] - expected)
    # A Bloom filter false positive overestimates a count by one quantisation level.
    assert np.mean(errors < 1e-9) > 0.9 and errors.max() < 0.2


def test_scores_depend_on_word_order_and_probabilities_sum_below_one(spark):
    model = ngrams.train_model(documents(spark, ["a b c d"] * 500), order=3)
    texts = ["a b c d", "d c b a", "", "a", "b", "c", "d"]
    scores = dict(
        ngrams.score_documents(documents(spark, texts), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 2
    assert sum(10**score for score in scores.values()) < 1


def test_outperforms_base_model_on_held_out_text(spark):
    held_out = queries.language_scores(spark, get_sample_data_dir("sf0.01")).filter(
        "held_out"
    )
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = ngrams.train_model(empty_df)
    assert ngrams.score_documents(empty_df, model).isEmpty()
    assert collect_rows(ngrams.score_documents(documents(spark, ["a"]), model)) == [
        (0, 2, 0, 0.0, 0.0)
    ]
