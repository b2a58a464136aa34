import random
from pathlib import Path

from pyspark.sql.functions import count_if

import corpus_pipeline
from cardsift.llm.tables import DOCUMENTS
from cardsift.sources import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import add_parquet_file, assert_same_rows


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean_texts = [" ".join(make_random_words(rng, 100)) for _ in range(30)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} and more",
        *EDGE_CASE_TEXTS[:5],
        "spam " * 50,
    ]
    docs = with_conflicting_columns(documents(spark, texts, ("a", "b")))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["quality_rules"] == list(range(32))
    assert ids_by_stage["near_duplicates"] == list(range(30))
    assert dict(docs.groupBy("source").count().collect()) == {"a": 21, "b": 9}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded.agg(count_if("decodes_exactly")).first()[0] == 30


def test_handles_edge_case_rows_and_cleans_up_intermediates(spark, tmp_path):
    def list_intermediate_dirs() -> set[Path]:
        checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
        return set(Path(checkpoint_dir).glob("cardsift/intermediate-*"))

    rng = random.Random(0)
    long_text, short_text, other_text = (
        " ".join(make_random_words(rng, length)) for length in (330_000, 50, 50)
    )
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, short_text),
        (3, short_text),
        (None, other_text),
    ]
    rows += [(4, None), (5, "")]
    add_parquet_file(DOCUMENTS, tmp_path, rows)
    workspace.get_checkpoint_dir(spark)
    dirs_before = list_intermediate_dirs()
    encoded = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decodes_exactly"
    )
    assert_same_rows(encoded, [(1, True), (3, True), (None, True)])
    assert len(list_intermediate_dirs() - dirs_before) == 1


def test_handles_fully_filtered_and_empty_corpora(spark, tmp_path):
    add_parquet_file(DOCUMENTS, tmp_path, [{"doc_id": 1}, {"text": "too short"}])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert corpus_pipeline.STAGES[0][1](spark, documents(spark, []), "").isEmpty()
