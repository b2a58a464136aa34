"""Batch-encode texts with the `tokenizers` library."""

import json
import os
from functools import lru_cache
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardsift.llm.buffers import build_binary_array, flatten_strings, lengths_to_offsets
from cardsift.llm.tokens.units import SPACE, UnitEncoder, pack_ids

# Bytes that are neither whitespace nor the lead byte of a possible UTF-8 whitespace character.
_IS_VISIBLE_BYTE = np.arange(256) > SPACE
_IS_VISIBLE_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER_BYTE = np.isin(np.arange(256), list(ascii_letters.encode()))
_NEWLINE, _FULL_STOP, _COMMA = b"\n.,"
_UNITS_PER_CALL = 256


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> UnitEncoder:
    """Return an encoder that matches the library's full-text ids, without adding special tokens."""
    # Spark allocates only one core to this worker.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in _to_string_list(texts)
        )
        return pa.array(
            [pack_ids(encoding.ids) for encoding in encodings], pa.large_binary()
        )

    if not _is_plain_byte_level(definition):
        return UnitEncoder(_no_boundaries, encode_texts)
    token_lengths = _get_token_byte_lengths(tokenizer)

    def encode_units(units: pa.Array) -> pa.Array:
        """Encode units in batches, recovering unit boundaries from the tokens' byte lengths."""
        encodings = (
            tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(_to_string_list(units), _UNITS_PER_CALL)
        )
        ids = np.frombuffer(
            b"".join(pack_ids(encoding.ids) for encoding in encodings), np.uint32
        )
        unit_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), flatten_strings(units)[1]
        )
        return build_binary_array(ids, 4 * unit_offsets)

    return UnitEncoder(_find_word_boundaries, encode_units)


def _to_string_list(units: pa.Array) -> list[str]:
    return units.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, by id. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _is_plain_byte_level(definition: str) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross `_find_word_boundaries`."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points.

    Splits fall before an isolated space, on both sides of an isolated newline, and between a letter
    and a following full stop or comma.
    """
    boundaries = _no_boundaries(content)
    inner = content[1:-1]
    whitespace = np.flatnonzero((inner == SPACE) | (inner == _NEWLINE)) + 1
    isolated = whitespace[
        _IS_VISIBLE_BYTE[content[whitespace - 1]]
        & _IS_VISIBLE_BYTE[content[whitespace + 1]]
    ]
    boundaries[isolated] = boundaries[isolated[content[isolated] == _NEWLINE] + 1] = (
        True
    )
    punctuation = np.flatnonzero((inner == _FULL_STOP) | (inner == _COMMA)) + 1
    boundaries[punctuation[_IS_LETTER_BYTE[content[punctuation - 1]]]] = True
    return boundaries


def _no_boundaries(content: np.ndarray) -> np.ndarray:
    return np.zeros(len(content), bool)
