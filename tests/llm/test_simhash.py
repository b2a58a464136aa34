"""Test SimHash clustering on synthetic texts against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from cardsift.llm import simhash
from cardsift.llm.simhash import fingerprints, signatures
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def flip_random_bits(
    rng: random.Random, bits: int, count: int, positions=range(64)
) -> int:
    return bits ^ sum(1 << position for position in rng.sample(positions, count))


def with_component_ids(rows: list[tuple[int, int]], max_distance: int) -> list[tuple]:
    component_ids = plain.connected_components(
        rows, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    return [(doc_id, signed(bits), component_ids[doc_id]) for doc_id, bits in rows]


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("stretch", [1, 40, 2**18])
def test_fingerprint_matches_reference_simhash(monkeypatch, width, stretch):
    monkeypatch.setattr(fingerprints, "STRETCH_BYTES", stretch)
    for text in (
        *EDGE_CASE_TEXTS[1:],
        "a tie of two",
        " ".join(make_random_words(random.Random(0), 300)),
    ):
        assert fingerprints.fingerprint(text.encode(), width) == signed(
            plain.simhash(text, width)
        )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_fingerprints_iff_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    originals = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    variants = [
        flip_random_bits(rng, bits, rng.randrange(distance + 2)) for bits in originals
    ]
    expected = with_component_ids(list(enumerate(originals + variants, -5)), distance)
    fingerprint_df = make_df(spark, FINGERPRINT_SCHEMA, [row[:2] for row in expected])
    assert_same_rows(simhash.link_fingerprints(fingerprint_df, distance), expected)


def test_splits_oversized_buckets_without_losing_matches(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(0), []
    odd_positions = range(1, 64, 2)
    centre = rng.getrandbits(64)
    # Both groups share nearly all even bits. One is a dense cluster; the other is isolated pairs.
    dense = [
        flip_random_bits(rng, centre, 5, [0, 2, *odd_positions]) for _ in range(250)
    ]
    isolated = [flip_random_bits(rng, centre, 16, odd_positions) for _ in range(100)]
    variants = [
        flip_random_bits(rng, bits, 2, odd_positions) ^ rng.randrange(2)
        for bits in isolated
    ]
    expected = with_component_ids(list(enumerate(dense + isolated + variants)), 3)

    def spy_verify_buckets(members, distance, verify=signatures.verify_buckets):
        max_bucket_sizes.append(
            members.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return verify(members, distance)

    monkeypatch.setattr(signatures, "verify_buckets", spy_verify_buckets)
    fingerprint_df = make_df(spark, FINGERPRINT_SCHEMA, [row[:2] for row in expected])
    assert_same_rows(
        simhash.link_fingerprints(fingerprint_df, bucket_rows=12), expected
    )
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 12


def test_clusters_edge_case_rows_and_near_duplicates(spark, no_broadcast):
    words = make_random_words(random.Random(1), 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        " ".join(words[:-1]).upper(),
        "long " * 600_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (4, "one"), (99, "one")]
    long_text_hash = plain.simhash("long " * 3, 3)
    fingerprint_rows = [
        (n, long_text_hash if n == len(texts) - 1 else plain.simhash(t, 3))
        for n, t in rows
    ]
    expected = with_component_ids(fingerprint_rows, 3)
    assert [row[2] for row in expected[:3] + expected[10:12]] == [0, 0, 0, 10, 10]

    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", [*rows, (None, "")])
    )
    actual = simhash.simhash_components(
        docs.withColumn("fingerprint", lit("x")), width=3
    )
    assert_same_rows(actual, [*expected, (None, 0, None)])


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [(5, "a b"), (5, "a b"), (6, "A  B"), (7, "other words"), (None, "a b")]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    docs = with_conflicting_columns(docs).withColumn(
        "headers", create_map("text", "doc_id")
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_handles_empty_input(spark):
    assert collect_rows(simhash.simhash_components(documents(spark, []))) == []
