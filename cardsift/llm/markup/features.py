"""Per-block feature vectors for the labeller: tag paths, hashed words and numeric features."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.hashing import hash_words
from cardsift.llm.markup.blocks import (
    BOILERPLATE_MASK,
    MAIN_CONTENT_BITS,
    PATH_FEATURES,
    Block,
    Element,
)

NUM_WORD_BUCKETS = 128
_NUM_PATHS = 5
_NUM_NUMERIC_FEATURES = 22
FEATURE_DIM = _NUM_PATHS * len(PATH_FEATURES) + _NUM_NUMERIC_FEATURES + NUM_WORD_BUCKETS

# Elements that hold body text, as opposed to layout containers.
_TEXT_ELEMENTS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_SENTENCE_TERMINATORS = tuple(".!?…。\"”'")
_MAX_CONTAINER_DEPTH = 6
_MIN_PROSE_CHARS = 60


class LeafBatch:
    """Compactly stored features for the concatenated blocks of a batch of pages."""

    def __init__(self, pages: Sequence[Sequence[Block]]) -> None:
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        blocks = [block for page in pages for block in page]
        self._paths = np.array([_paths(block) for block in blocks], np.uint64).reshape(
            -1, _NUM_PATHS
        )
        words, lengths = hash_words(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        self._buckets = (words % NUM_WORD_BUCKETS).astype(np.uint8)
        self._word_offsets = lengths_to_offsets(lengths)
        context_features = np.array(
            [row for page in pages for row in _measures(page)], np.float32
        )
        length_features = (np.log1p(lengths) / 3, lengths < 4, lengths > 20)
        self._measures = np.column_stack(
            [
                context_features.reshape(
                    -1, _NUM_NUMERIC_FEATURES - len(length_features)
                ),
                *length_features,
            ]
        )

    def __len__(self) -> int:
        return len(self._paths)

    def vectors(self, start: int, stop: int) -> np.ndarray:
        """Return one row of `FEATURE_DIM` features for each block in `[start, stop)`."""
        bit_positions = np.arange(len(PATH_FEATURES), dtype=np.uint64)
        paths = (self._paths[start:stop, :, None] >> bit_positions & 1).reshape(
            -1, _NUM_PATHS * len(bit_positions)
        )
        offsets = self._word_offsets[start : stop + 1]
        lengths = np.diff(offsets)
        row_offsets = np.repeat(np.arange(len(lengths)) * NUM_WORD_BUCKETS, lengths)
        flat_indices = row_offsets + self._buckets[offsets[0] : offsets[-1]]
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * NUM_WORD_BUCKETS
        ).reshape(-1, NUM_WORD_BUCKETS)
        feature_groups = [
            paths,
            self._measures[start:stop],
            counts / (lengths[:, None] + 2),
        ]
        return np.concatenate(
            feature_groups, axis=1, dtype=np.float32, casting="unsafe"
        )


def _paths(block: Block) -> tuple[int, ...]:
    element = block.element
    parent_features = (element.parent or element).own
    return (
        block.inline_path,
        element.own,
        parent_features,
        element.inner_path,
        element.path,
    )


def _measures(page: Sequence[Block]) -> Iterator[tuple]:
    """Yield numeric features for each block and its container, relative to the rest of the page."""
    ancestor_chains = [_get_ancestors(block.element) for block in page]
    block_counts = Counter(
        element for ancestors in ancestor_chains for element in ancestors
    )
    containers = [
        _find_container(ancestors, block_counts) for ancestors in ancestor_chains
    ]
    prose_chars = Counter()
    link_chars = Counter()
    container_sizes = Counter()
    prose_chars_by_parent = Counter()
    for block, container in zip(page, containers):
        non_link_chars = max(len(block.text) - block.link_chars, 0)
        prose_chars[container] += non_link_chars
        prose_chars_by_parent[container.parent] += non_link_chars
        link_chars[container] += block.link_chars
        container_sizes[container] += 1
    total_prose_chars = prose_chars.total() or 1
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    h1_containers = {
        container
        for block, container in zip(page, containers)
        if block.element.name == "h1"
    }
    page_mask = reduce(or_, (block.element.path for block in page), 0)
    title_index, article = _find_title_and_article(page, ancestor_chains)
    has_menu = any(
        2 * block.link_chars > len(block.text) + 20 for block in page
    ) or any(
        link_chars[container] > prose_chars[container] for container in container_sizes
    )
    is_boilerplate_free = not (has_menu or page_mask & BOILERPLATE_MASK)
    prev_depth, prev_container = 0, None
    for index, (block, container) in enumerate(zip(page, containers)):
        yield (
            *(bool(page_mask & bit & ~block.element.path) for bit in MAIN_CONTENT_BITS),
            is_boilerplate_free,
            len(container_sizes) == 1,
            index > 0 and page[index - 1].line == block.line,
            index < title_index,
            article in ancestor_chains[index],
            min(block.link_chars / len(block.text), 1),
            block.text.endswith(_SENTENCE_TERMINATORS),
            min(block.closed, 6) / 3,
            max(min(block.element.depth - prev_depth, 4), -4) / 2,
            container is prev_container,
            container in h1_containers,
            prose_chars[container] / total_prose_chars,
            prose_chars[container] / max_prose_chars,
            prose_chars_by_parent[container.parent] / total_prose_chars,
            link_chars[container]
            / (link_chars[container] + prose_chars[container] + 1),
            min(container_sizes[container], 10) / 5,
        )
        prev_depth = block.element.depth
        prev_container = container


def _get_ancestors(element: Element) -> list[Element]:
    """Return the element and its nearest ancestors, innermost first."""
    ancestors = [element]
    while len(ancestors) <= _MAX_CONTAINER_DEPTH and ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _find_container(
    ancestors: Sequence[Element], block_counts: Counter[Element]
) -> Element:
    """Return the nearest layout container with multiple blocks, skipping single-block wrappers."""
    candidates = (
        e for e in ancestors if e.name not in _TEXT_ELEMENTS and block_counts[e] > 1
    )
    return next(candidates, ancestors[-1])


def _find_title_and_article(
    page: Sequence[Block], ancestor_chains: Sequence[Sequence[Element]]
) -> tuple[int, Element | None]:
    """Return the likely title's index and its lowest common ancestor with the prose after it.

    The title is the last h1 followed by prose, falling back to the first such h2.
    """
    headings: dict[str, tuple[int, int]] = {}
    pending_headings: dict[str, int] = {}
    for index, block in enumerate(page):
        name = block.element.name
        if name == "h1" or (name == "h2" and name not in headings):
            pending_headings[name] = index
        elif (
            pending_headings and len(block.text) - block.link_chars >= _MIN_PROSE_CHARS
        ):
            headings |= {
                name: (heading_index, index)
                for name, heading_index in pending_headings.items()
            }
            pending_headings = {}
    if not headings:
        return 0, None
    title_index, prose_index = headings[min(headings)]
    return title_index, next(
        (e for e in ancestor_chains[title_index] if e in ancestor_chains[prose_index]),
        None,
    )
