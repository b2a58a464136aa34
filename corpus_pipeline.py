"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the shared directory, so losing an executor requires recomputing at most part of one stage.
Intermediate results are deleted, leaving only the final output.

Every stage reads texts of any length without truncation, returns no rows for an empty table, and
accepts extra columns with any name. All stages except the last pass those columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.llm import jaccard, mixing, quality
from cardsift.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS
from cardsift.llm.tables import DOCUMENTS
from cardsift.llm.tokens import unigram
from cardsift.llm.tokens.units import resolve_tokenizer_path
from cardsift.sources.workspace import only_result, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts are dropped. A document without a source is evaluated on its own. Null ids
    have no effect, and duplicate rows are each counted and get the same result.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component at 80% Jaccard similarity of five-word shingles.

    One row with the smallest id is kept, even if that id is duplicated. Rows with a null id, null
    text or no words are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights.

    Rows are ordered by shard, so each contiguous range has those weights. Texts that are null or
    have no words are dropped, and the null source is ordered last. Rows with the same source and id
    are kept or dropped together.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text.

    Each row is encoded independently, even if its id is null or duplicated. Null text is treated
    as empty.
    """
    return unigram.round_trip(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = only_result(stage)(spark, docs, sf_dir)
        release_materialized(previous_docs)
    return docs
