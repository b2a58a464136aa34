"""Test the built-in queries on generated data against SQL and Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsift.llm import queries
from cardsift.llm.tables import DOCUMENTS, PAGES
from cardsift.llm.tokens.units import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpus import run_sql
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    collect_rows,
    get_sample_data_dir,
    write_files,
)

SAMPLE_DATA_DIR = get_sample_data_dir("sf0.01")


def table(name, data_dir=SAMPLE_DATA_DIR):
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def assert_matches(actual, query_name, data_dir=SAMPLE_DATA_DIR, **views):
    statement = (files("cardsift.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    expected = run_sql(data_dir, statement, **views)
    assert_same_rows(actual.select(expected.column_names), collect_rows(expected))


def test_quality_verdicts(spark):
    verdicts = queries.quality_verdicts(spark, SAMPLE_DATA_DIR)
    assert_matches(verdicts, "quality_measures")
    predictions = dict(verdicts.select("doc_id", "kept").collect())
    matches = [predictions[doc_id] == label for doc_id, label, _ in table("labels")]
    assert np.mean(matches) > 0.95


def test_similar_documents(spark):
    assert_matches(
        queries.similar_documents(spark, SAMPLE_DATA_DIR), "similarity_components"
    )


def test_simhash_groups(spark, tmp_path):
    sample_docs = [row[:2] for row in table("documents")]
    docs = [
        *sample_docs,
        *((-1 - doc_id, f"{text} and more") for doc_id, text in sample_docs[:50]),
    ]
    add_parquet_file(DOCUMENTS, tmp_path, docs)
    fingerprints = [(doc_id, plain.simhash(text, 3)) for doc_id, text in docs]
    component_ids = plain.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id]) for doc_id, bits in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)
    assert len(set(component_ids.values())) < len({bits for _, bits in fingerprints})


def test_language_scores(spark):
    ids = [row[0] for row in table("documents") if zlib.crc32(b"%d" % row[0]) % 5 == 1]
    scores = queries.language_scores(spark, SAMPLE_DATA_DIR)
    assert_matches(scores, "base_scores", held_out_ids=pa.table({"doc_id": ids}))


def test_main_text(spark):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, extract_article_text(page)) for page_id, _, page in table("pages")
    ]
    assert_same_rows(
        queries.main_text(spark, SAMPLE_DATA_DIR).select("page_id", "text"), expected
    )


def test_web_archive_matches_reference_after_rerun_in_same_directory(spark, tmp_path):
    sample_pages = table("pages")
    pages = [
        *sample_pages,
        *((-n, url, page) for n, (_, url, page) in enumerate(sample_pages[::3] * 2, 1)),
    ]
    add_parquet_file(PAGES, tmp_path, pages)
    max_id_by_page = {page: n for n, _, page in sorted(pages)}
    expected = []
    for n, url, page in pages:
        payload = page.encode()
        is_revisit = len(payload) >= 1000 and n != max_id_by_page[page]
        type_and_ref = (
            ("revisit", max_id_by_page[page]) if is_revisit else ("response", None)
        )
        expected.append(
            (n, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref, url)
        )
    queries.web_archive(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_rows(
        queries.web_archive(spark, str(tmp_path), str(tmp_path / "job")), expected
    )


def test_token_files_ignores_output_of_interrupted_run(spark, tmp_path):
    job_dir = write_files(tmp_path, {"run-1/tokens-0.rans": "cut off"})
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE))
    start = 0
    expected = []
    for doc_id, text, *_ in sorted(table("documents")):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, SAMPLE_DATA_DIR, job_dir), expected)


def test_sentence_pieces(spark):
    tokenizer = SentencePieceProcessor(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    encoded = collect_rows(queries.sentence_pieces(spark, SAMPLE_DATA_DIR))
    decoded = [
        (doc_id, tokenizer.decode(ids), exact) for doc_id, ids, _, exact in encoded
    ]
    assert_same_rows(
        decoded, [(doc_id, text, True) for doc_id, text, *_ in table("documents")]
    )


def test_url_verdicts(spark):
    verdicts = queries.url_verdicts(spark, SAMPLE_DATA_DIR)
    assert verdicts.count() == len(table("pages"))
    assert verdicts.filter("rule IS NULL AND verdict = 'block'").isEmpty()


def test_source_mix(spark):
    word_counts = Counter()
    for row in queries.source_mix(spark, SAMPLE_DATA_DIR).collect():
        word_counts[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert all(
        n_sampled == pytest.approx(target, rel=0.01)
        for (_, target), n_sampled in word_counts.items()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours(spark, scale):
    data_dir = get_sample_data_dir(scale)
    ids, vectors, _ = map(np.array, zip(*table("embeddings", data_dir)))
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
