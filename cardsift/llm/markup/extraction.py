"""Train the block labeller and apply it to a DataFrame of pages."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import batched, combinations, compress, groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from cardsift.llm.markup import layouts, lstm
from cardsift.llm.markup.blocks import Block, extract_leaf_blocks, blocks_to_text
from cardsift.llm.markup.features import LeafBatch
from cardsift.llm.workers import Batches, map_batches, slice_batches

NUM_TRAINING_PAGES = 4000
EPOCHS = 6
_PAGES_PER_TRAINING_BATCH = 24
_MAX_CANDIDATES_PER_LINE = 256
_HTML_BYTES_PER_BATCH = 2**20


def extract_main_text(
    pages_df: DataFrame, labeller: lstm.Labeller | None = None
) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text`, `n_chars`.

    The text consists of the blocks labelled as main content, in document order, one per line.
    It is empty for null HTML and for pages without an article. Rows are processed independently,
    IDs and URLs pass through even if null or duplicated, and other columns are ignored. Pages are
    never truncated, and empty input produces no rows.
    """
    broadcast_labeller = pages_df.sparkSession.sparkContext.broadcast(
        labeller or default_labeller()
    )

    def extract_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            texts = pa.array(
                extract_main_texts(batch["html"].to_pylist(), broadcast_labeller.value),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages_df.select(
        col("page_id").cast("bigint").alias("page_id"), "url", "html"
    )
    extracted_df = map_batches(
        input_df, extract_partition, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_texts(
    pages: Sequence[str | None], labeller: lstm.Labeller
) -> list[str]:
    blocks = [extract_leaf_blocks(html or "") for html in pages]
    leaf_batch = LeafBatch(blocks)
    predictions = np.split(labeller.log_odds(leaf_batch) > 0, leaf_batch.offsets[1:-1])
    return [blocks_to_text(compress(*page)) for page in zip(blocks, predictions)]


def train_labeller(
    examples_df: DataFrame, max_pages: int = NUM_TRAINING_PAGES
) -> lstm.Labeller:
    """Train on a deterministic sample of at most `max_pages` rows of `html` and its main `text`.

    Leaves are labelled as main text if they form a line of `text`. Rows with a null are ignored.
    """
    sample_df = (
        examples_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    return _fit_labeller(sample_df.collect())


@cache
def default_labeller() -> lstm.Labeller:
    """Return a labeller trained on synthetic pages. Training is deterministic and runs once."""
    return _fit_labeller(layouts.generate_labelled_pages(NUM_TRAINING_PAGES))


def _fit_labeller(examples: Iterable[tuple[str, str]]) -> lstm.Labeller:
    parsed = (
        (extract_leaf_blocks(html), set(text.split("\n"))) for html, text in examples
    )
    # The longest page in a batch determines the step time, so batch pages of similar length.
    sorted_pages = sorted(
        (page for page in parsed if page[0]), key=lambda page: len(page[0])
    )
    batches = [
        _build_training_batch(pages)
        for pages in batched(sorted_pages, _PAGES_PER_TRAINING_BATCH)
    ]
    if not batches:
        raise ValueError("there is no page with text to learn from")
    return lstm.fit(batches, max(EPOCHS, EPOCHS * 25 // len(batches)))


def _build_training_batch(
    pages: Sequence[tuple[list[Block], set[str]]],
) -> tuple[LeafBatch, np.ndarray]:
    labels = [
        label
        for blocks, target_lines in pages
        for _, leaves in groupby(blocks, attrgetter("line"))
        for label in _label_leaves(list(leaves), target_lines)
    ]
    return LeafBatch([blocks for blocks, _ in pages]), np.array(labels, np.float32)


def _label_leaves(leaves: Sequence[Block], target_lines: set[str]) -> list[bool]:
    """Label as main text the largest subset of a block's leaves that forms a target line."""
    subsets = (
        subset
        for size in range(len(leaves), 0, -1)
        for subset in combinations(leaves, size)
    )
    main_leaves = next(
        (
            subset
            for subset in islice(subsets, _MAX_CANDIDATES_PER_LINE)
            if blocks_to_text(subset) in target_lines
        ),
        (),
    )
    return [leaf in main_leaves for leaf in leaves]
