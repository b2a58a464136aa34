"""Find the periodic runs in each document and remove their repeats.

Documents are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Sequence
from itertools import compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.llm.periodic.diagonals import Run, scan
from cardsift.llm.workers import Batches, map_batches, slice_batches

MIN_LENGTH = 12
MIN_REPEATS = 2

_RUNS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
_RESULT_SCHEMA = (
    "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_words bigint, n_dropped bigint, text string"
)
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\s*\S+")


def find_runs(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return `doc_id`, `runs`, `n_words`, `n_dropped` and the `text` with repeats removed, per row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a span of at
    least `min_length` words that contains its smallest `period` at least `min_repeats` times and
    cannot be extended in either direction. Runs may overlap or nest, and are sorted by `start` and
    then `period`. Words after the first period of any run are dropped along with their leading
    whitespace. All other text is preserved, including line breaks.

    Texts are never truncated. A null text stays null and has no words. Rows are processed
    independently, even if their ids are null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    _validate_thresholds(min_length, min_repeats)

    def analyze_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            columns = _analyze_texts(batch["text"], min_length, min_repeats)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts_df = docs_df.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(texts_df, analyze_batches, _RESULT_SCHEMA)


def collapse_runs(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Remove repeats from `text` as in `find_runs`, keeping all rows and columns of `docs_df`."""
    _validate_thresholds(min_length, min_repeats)

    def collapse_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            text = _analyze_texts(batch["text"], min_length, min_repeats)["text"]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)

    return map_batches(docs_df, collapse_batches, docs_df.schema)


def _validate_thresholds(min_length: int, min_repeats: int) -> None:
    if min_length < 2 or min_repeats < 2:
        raise ValueError("a run needs at least two words and two repeats")


def _analyze_texts(
    texts: pa.Array, min_length: int, min_repeats: int
) -> dict[str, pa.Array]:
    results = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = (text or b"").split()
        runs = sorted(
            scan(words, min_length, min_repeats), key=attrgetter("start", "period")
        )
        results.append(
            (runs, len(words), *(_remove_repeats(text, runs) if runs else (0, text)))
        )
    runs, n_words, n_dropped, collapsed_texts = zip(*results)
    return {
        "runs": pa.array(runs, _RUNS_ARROW_TYPE),
        "n_words": pa.array(n_words, pa.int64()),
        "n_dropped": pa.array(n_dropped, pa.int64()),
        "text": pa.array(collapsed_texts, pa.binary()).view(pa.string()),
    }


def _remove_repeats(text: bytes, runs: Sequence[Run]) -> tuple[int, bytes]:
    """Return the number of repeated words and the text with those words removed."""
    last_word_end = len(text.rstrip())
    words = _WORD_WITH_SPACE_PATTERN.findall(text, 0, last_word_end)
    starts, lengths, periods = np.array(runs).T
    repeat_ends = np.zeros(len(words), np.int64)
    np.maximum.at(repeat_ends, starts + periods, starts + lengths)
    drop_mask = np.maximum.accumulate(repeat_ends) > np.arange(len(words))
    return (
        int(drop_mask.sum()),
        b"".join(compress(words, (~drop_mask).tolist())) + text[last_word_end:],
    )
