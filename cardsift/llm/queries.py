"""Jobs that run the corpus operators on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, regexp_extract

from cardsift.llm import (
    jaccard,
    markup,
    mixing,
    neighbours,
    ngrams,
    quality,
    simhash,
    urls,
    warc,
)
from cardsift.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from cardsift.llm.tokens import shards, unigram
from cardsift.llm.tokens.units import resolve_tokenizer_path
from cardsift.sources import workspace

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Captures the document id at the end of a page's URL path.
DOC_ID_PATTERN = r"/([0-9]+)(/|\.html?)?$"


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return markup.extract_main_text(PAGES.read(spark, data_dir))


def web_archive(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return the result of reading them back."""
    output_dir = workspace.new_run_dir(spark, job_dir, "web_archive")
    warc.archive_pages(PAGES.read(spark, data_dir), output_dir)
    return warc.read_archived_pages(spark, output_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page counts against its host if its document is labelled low quality or toxic.
    """
    pages = PAGES.read(spark, data_dir)
    _, path = urls.split_url(col("url"))
    doc_id = regexp_extract(path, DOC_ID_PATTERN, 1).try_cast("bigint").alias("doc_id")
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    labelled = pages.select("url", doc_id).join(LABELS.read(spark, data_dir), "doc_id")
    return urls.judge_urls(
        pages, labelled.select("url", is_bad), urls.rule_table(spark, URL_RULES)
    )


def token_files(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and read back the per-document metadata."""
    output_dir = workspace.new_run_dir(spark, job_dir, "token_files")
    docs = DOCUMENTS.read(spark, data_dir)
    shards.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BPE_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return shards.read_token_files(spark, output_dir, with_ids=False)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return unigram.round_trip(
        DOCUMENTS.read(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document passes the rule and source checks."""
    return quality.evaluate_documents(DOCUMENTS.read(spark, data_dir))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model trained on an 80% split of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 5
    held_out = fold.eqNullSafe(1)
    model = ngrams.train_model(docs.filter(~held_out))
    return ngrams.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


@workspace.only_result
def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return neighbours.build_index(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


@workspace.only_result
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and their place in a corpus-sized mix."""
    return mixing.plan_mix(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS).taken()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 90% Jaccard similarity of three-word shingles."""
    return jaccard.similarity_components(
        DOCUMENTS.read(spark, data_dir), width=3, percent=90
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word-shingle SimHashes are connected within Hamming distance 3."""
    components = simhash.simhash_components(
        DOCUMENTS.read(spark, data_dir), width=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
