"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.llm.tables import DOCUMENTS
from tests.support import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "  two   words ",
    "Tabs\tand\x0bother\x0cspace\r\nare SPACE, but\u00a0this\u2003is\x1cnot.",
    "Éa İstanbul ſtraße 日本語 🙂 a\u0301 \x00 ▁marker ▁",
    "it's <|endoftext|> we'll  \n\n see., 1,000.5 x.\ny\u00a0\nz \u2003 <s>",
    "x" * 5000,
    "long " * 3000 + "end",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("site",),
) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS.schema, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    column_names = (
        "row carried host path rule verdict kept n_words size start target taken copies document "
        "region shingles component_id n_shingles ids result score rank vector cell block shard "
        "payload page sha1 n_tokens count _range"
    )
    return df.withColumns({column: lit("extra") for column in column_names.split()})


def run_sql(data_dir: str, statement: str, **views: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in views.items():
            connection.register(name, table)
        for name in ("documents", "pages", "embeddings"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(statement).to_arrow_table()
