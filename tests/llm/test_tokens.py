import io
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsift.llm.queries import BPE_TOKENIZER_FILE, PIECE_MODEL_FILE
from cardsift.llm.tokens import bpe, rans, shard_format, shards, unigram
from cardsift.llm.tokens.trie import DoubleArrayTrie
from cardsift.llm.tokens.units import resolve_tokenizer_path
from cardsift.sources import storage, workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, mount_directory, collect_rows

BPE_PATH = resolve_tokenizer_path(BPE_TOKENIZER_FILE)
PIECE_PATH = resolve_tokenizer_path(PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(BPE_PATH)
DEFINITION = Path(BPE_PATH).read_text(encoding="utf-8")
PIECES = Path(PIECE_PATH).read_bytes()

FRAGMENTS = [
    *" \n\t.,'1sé▁\u00a0\u2003\x85\x1c🙂",
    " ",
    "\n",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def library_ids(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_per_word_bpe_encoding_matches_reference_tokenizer(texts):
    ids, offsets = bpe.load_encoder(DEFINITION).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    ids, _ = bpe.load_encoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    reference = Tokenizer.from_file(path)
    assert ids.tolist() == [
        i for text in EDGE_CASE_TEXTS for i in library_ids(text, reference)
    ]


@pytest.mark.parametrize("count", [1, 255, 513, 100_003])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_round_trip(count, symbols):
    ids = (np.random.default_rng(count).zipf(1.3, count) % symbols).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    assert (table.decode(table.encode(ids), count) == ids).all()


def test_rans_encoded_size_is_close_to_entropy():
    ids = (np.random.default_rng(0).zipf(1.2, 300_000) % 5000).astype(np.uint32)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(rans.FrequencyTable.from_counts(counts).encode(ids)) < 1.04 * entropy_bytes
    )


def test_shard_reader_detects_corruption_at_every_byte():
    block = shard_format.Block(
        np.array([(7, True, 90)], shard_format.DOCUMENT_DTYPE), np.arange(90) % 9
    )
    file = io.BytesIO()
    shard_format.write_shard(file, [block])
    for offset in range(file.tell()):
        # Simulate corruption by flipping one bit.
        corrupted = bytearray(file.getvalue())
        corrupted[offset] ^= 1
        with pytest.raises(rans.CorruptData):
            shard_format.ShardReader(io.BytesIO(corrupted)).block(0)


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(make_random_words(rng, rng.randrange(60))) for _ in range(200)),
    ]
    rows = [*enumerate(texts, -5), (900, "twice"), (900, "twice"), (None, "no id")]
    docs_df = make_df(
        spark, "doc_id bigint, text string", rng.sample(rows, len(rows))
    ).repartition(5)
    output_dir = str(tmp_path / "with space")
    shards.write_token_files(
        with_conflicting_columns(docs_df), output_dir, BPE_PATH, 2, 1000, 3
    )

    ids = [library_ids(text) + [2] for _, text in rows]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)) for token_ids in ids
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(
        zip((row[0] for row in rows), offsets, map(len, ids), checksums, ids)
    )
    assert len(list(Path(output_dir).glob("*.rans"))) > 5
    Path(output_dir, "tokens-of-a-lost-task.rans").write_bytes(b"made-up leftovers")
    assert_same_rows(shards.read_token_files(spark, output_dir), expected)
    assert_same_rows(
        shards.read_token_files(spark, output_dir, doc_ids=(10, 19)), expected[15:25]
    )
    with pytest.raises(FileExistsError):
        shards.write_token_files(docs_df, output_dir, BPE_PATH, 2)


def test_token_files_round_trip_through_mount_without_leaving_intermediate_files(
    spark, tmp_path
):
    def list_intermediate_files() -> list[str]:
        return storage.names(
            spark, workspace.get_checkpoint_dir(spark), "cardsift/intermediate-*"
        )

    output_dir = storage.join(mount_directory(spark, tmp_path), "new", "tokens")
    files_before = list_intermediate_files()
    shards.write_token_files(documents(spark, ["one text"]), output_dir, BPE_PATH, 2)
    result_df = shards.read_token_files(spark, output_dir).select("ids")
    assert collect_rows(result_df) == [(library_ids("one text") + [2],)]
    assert (
        list(tmp_path.glob("new/tokens/*.rans"))
        and list_intermediate_files() == files_before
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    shards.write_token_files(documents(spark, []), str(tmp_path / "none"), BPE_PATH, 2)
    assert shards.read_token_files(spark, str(tmp_path / "none")).isEmpty()
    assert unigram.round_trip(documents(spark, []), PIECE_PATH).isEmpty()


@given(st.sets(st.binary(min_size=1, max_size=3)), st.binary(max_size=4))
def test_trie_prefix_search_matches_brute_force(keys, suffix):
    key_to_id = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie(key_to_id)
    for text in (suffix, *(key + suffix for key in keys)):
        expected = [
            (end, key_to_id[text[:end]])
            for end in range(len(text) + 1)
            if text[:end] in keys
        ]
        assert list(trie.matches(text, 0)) == expected


@settings(deadline=None, max_examples=200)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_unigram_encode_decode_round_trip(texts):
    model = unigram.load_model(PIECES)
    ids = model.encode(pa.array(texts))
    assert model.decode(ids).to_pylist() == texts
    for text, actual_ids in zip(texts, ids.to_pylist()):
        full_text_ids = model.best_pieces(f" {text}".encode()) if text else []
        scores = [
            sum(model.scores.get(i, -1000) for i in path)
            for path in (actual_ids, full_text_ids)
        ]
        assert scores[0] == pytest.approx(scores[1])


def build_unigram_model_file(scores):
    """Serialize a unigram model with byte fallback and no normalisation to protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token, score, piece_type):
        return encode_field(
            1,
            encode_field(1, token.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(token, score, 1) for token, score in scores.items()]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_with_fallback)
        + encode_field(3, preserve_whitespace)
    )


def test_viterbi_score_matches_sentencepiece_on_unigram_model():
    rng = random.Random(1)
    vocab = {
        "".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(120)
    } | set("abé▁")
    model_proto = build_unigram_model_file(
        {token: -rng.uniform(1, 9) for token in sorted(vocab)}
    )
    model = unigram.UnigramModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aabbé  z語", k=rng.randrange(30))) for _ in range(300)
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        assert reference.decode(ids) == text
        scores = [
            sum(model.scores.get(i, -99) for i in path)
            for path in (ids, reference.encode(text))
        ]
        assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_viterbi_finds_highest_scoring_segmentation():
    model = unigram.load_model(PIECES)
    reference = SentencePieceProcessor(model_proto=PIECES)
    scores = {
        reference.id_to_piece(piece_id): score
        for piece_id, score in model.scores.items()
    }

    def iter_segmentation_scores(text):
        yield from [0.0] * (not text)
        for end in range(1, len(text) + 1):
            if text[:end] in scores:
                yield from (
                    scores[text[:end]] + suffix_score
                    for suffix_score in iter_segmentation_scores(text[end:])
                )

    texts = [
        "unbelievable",
        "in the theatre",
        "a  b, c.",
        "Übergänge",
        "ththeringon",
        "x1000th",
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        best_score = max(
            iter_segmentation_scores(f" {text}".replace(" ", unigram.SPACE_MARKER))
        )
        assert sum(model.scores[piece_id] for piece_id in ids) == pytest.approx(
            best_score
        )


def test_bpe_encodes_multi_slice_text_exceeding_initial_cache_capacity():
    text = " ".join(make_random_words(random.Random(0), 350_000, vocabulary=50_000))
    encoder = bpe.load_encoder(DEFINITION)
    expected = library_ids(text)
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_unigram_dataframe_round_trip(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    encoded_df = unigram.encode_pieces(docs_df, PIECE_PATH)
    decoded_df = unigram.decode_pieces(encoded_df.drop("text"), PIECE_PATH)
    assert_same_rows(
        decoded_df.select(docs_df.drop("ids").columns),
        collect_rows(docs_df.drop("ids")),
    )
    assert {
        row.decodes_exactly for row in unigram.round_trip(docs_df, PIECE_PATH).collect()
    } == {True}


def test_decode_handles_unknown_and_control_ids():
    ids = pa.array([[1, 264, 2], [99_999], [3 + 0xC3], None])
    assert unigram.load_model(PIECES).decode(ids).to_pylist() == [
        "a",
        "⁇ ",
        "\ufffd",
        None,
    ]
