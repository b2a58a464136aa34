"""SentencePiece unigram tokenization (Kudo 2018), which finds the most likely segmentation.

Text is not normalised, so encoding is lossless when the model has byte fallback. To guarantee this,
the whitespace marker in a piece is treated as a space, and a literal marker in the input is encoded
as bytes.
"""

import math
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from cardsift.llm.buffers import build_binary_array, flatten_strings
from cardsift.llm.tokens.trie import DoubleArrayTrie
from cardsift.llm.tokens.units import UnitEncoder, pack_ids
from cardsift.llm.workers import Batches, map_batches, slice_batches

# Constants defined by SentencePiece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_FALLBACK = -1

# Encoding and decoding a slice uses about 40x its size in memory, which the worker then retains.
_SLICE_BYTES = 2**18


class UnigramModel:
    """Unigram tokenizer built from the pieces and log probabilities of a SentencePiece model.

    BPE models store ranks instead of probabilities. Ranks are converted using Zipf's law, so a BPE
    vocabulary also works, although the segmentation differs from what BPE would produce.
    """

    def __init__(self, model_file: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_file)
        self.scores = _log_scores(processor)
        self._unknown = processor.unk_id()
        self._fallback_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._starts_with_space = processor.normalize("a").startswith(SPACE_MARKER)
        vocab = [_spelling(processor, piece_id) for piece_id in range(len(processor))]
        self._bytes = {
            piece[0]: i for i, piece in enumerate(vocab) if processor.is_byte(i)
        }
        self._spellings = pa.array(vocab, pa.large_binary())
        self._trie = DoubleArrayTrie(
            {vocab[piece_id]: piece_id for piece_id in self.scores}
        )
        self._is_edge = _build_boundary_table(
            [vocab[piece_id] for piece_id in self.scores]
        )
        self._units = UnitEncoder(self._cuts, self._encode_units)

    def best_pieces(self, text: bytes) -> list[int]:
        """Return the Viterbi path. Out-of-vocabulary characters use a low-scoring byte fallback."""
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [(0, _FALLBACK)] * (len(text) + 1)
        start = 0
        while start < len(text):
            lead = text[start]
            char_end = min(
                start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), len(text)
            )
            for end, piece_id in self._trie.matches(text, start):
                if (score := best_scores[start] + self.scores[piece_id]) > best_scores[
                    end
                ]:
                    best_scores[end], backpointers[end] = score, (start, piece_id)
            if (score := best_scores[start] + self._fallback_score) > best_scores[
                char_end
            ]:
                best_scores[char_end], backpointers[char_end] = score, (
                    start,
                    _FALLBACK,
                )
            start = char_end
        ids, end = [], len(text)
        while end:
            start, piece_id = backpointers[end]
            ids += (
                [piece_id]
                if piece_id != _FALLBACK
                else self._fallback(text[start:end])[::-1]
            )
            end = start
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids. Empty text gives an empty list, and null stays null."""
        if self._starts_with_space:
            empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
            prefixed = pc.binary_join_element_wise(empty, texts, space)
            texts = pc.if_else(pc.equal(texts, empty), texts, prefixed)
        ids, offsets = self._units.encode(texts)
        offsets = pa.array(offsets, pa.int32())
        ids = ids.view(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids map to the unknown token."""
        pieces = ids.flatten().fill_null(self._unknown).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._spellings)), pieces, self._unknown
        )
        content, offsets = flatten_strings(self._spellings.take(pieces))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        joined = build_binary_array(
            content, offsets[np.concatenate([[0], np.cumsum(lengths)])]
        )
        prefix = b" " if self._starts_with_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_units(self, units: pa.Array) -> pa.Array:
        raw_units = units.to_numpy(zero_copy_only=False)
        return pa.array(
            [pack_ids(self.best_pieces(unit)) for unit in raw_units], pa.large_binary()
        )

    def _fallback(self, character: bytes) -> list[int]:
        return (
            [self._bytes[byte] for byte in character]
            if self._bytes
            else [self._unknown]
        )

    def _cuts(self, content: np.ndarray) -> np.ndarray:
        byte_pairs = content.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        return self._is_edge.ravel().take(byte_pairs)


@lru_cache(maxsize=1)
def load_model(model_file: bytes) -> UnigramModel:
    return UnigramModel(model_file)


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Encode `text_col` as piece ids in `output_col`, replacing any existing column of that name.

    Null stays null and empty text gives an empty array. Rows are encoded independently and are
    never truncated.
    """
    return _apply_tokenizer(
        docs, model_path, text_col, output_col, ArrayType(IntegerType()), "encode"
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Invert `encode_pieces`. Control ids produce no text, and invalid UTF-8 becomes U+FFFD."""
    return _apply_tokenizer(df, model_path, ids_col, output_col, StringType(), "decode")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document and check that its ids decode back to `text`.

    Returns `doc_id`, `ids`, `n_tokens` and `decodes_exactly` for each row. Null text is treated as
    empty, and text is never truncated. Rows are processed independently, regardless of `doc_id`.
    Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_and_verify(batches: Batches) -> Batches:
        model = load_model(broadcast_model.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            texts = batch["text"].fill_null("")
            ids = model.encode(texts)
            is_exact = pc.equal(model.decode(ids), texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decodes_exactly": is_exact}
            )

    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    encoded = map_batches(
        texts,
        encode_and_verify,
        "doc_id bigint, ids array<int>, decodes_exactly boolean",
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "decodes_exactly")


def _apply_tokenizer(
    df: DataFrame,
    model_path: str,
    input_col: str,
    output_col: str,
    output_type: DataType,
    method: str,
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def convert_batches(batches: Batches) -> Batches:
        convert = getattr(load_model(broadcast_model.value), method)
        for batch in slice_batches(batches, "source", _SLICE_BYTES):
            yield pa.record_batch(
                {"row": batch["row"], "result": convert(batch["source"])}
            )

    packed = df.select(struct("*").alias("row"), col(input_col).alias("source"))
    schema = StructType().add("row", df.schema).add("result", output_type)
    other_cols = (
        col("row")[name].alias(name) for name in df.columns if name != output_col
    )
    return map_batches(packed, convert_batches, schema).select(
        *other_cols, col("result").alias(output_col)
    )


def _build_boundary_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary not spanned by any piece.

    Every segmentation splits at such a boundary, so Viterbi can run on each side independently.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \n.,")] = is_boundary[ord("\n")] = True
    for piece in pieces:
        is_boundary[list(piece[:-1]), list(piece[1:])] = False
    return is_boundary


def _log_scores(processor: SentencePieceProcessor) -> dict[int, float]:
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    scores = [processor.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
    return dict(zip(piece_ids, scores))


def _spelling(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT
        if processor.is_unknown(piece_id)
        else piece.replace(SPACE_MARKER, " ")
    ).encode()
