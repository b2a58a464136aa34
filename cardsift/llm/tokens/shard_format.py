"""Binary layout of a token shard file. All numbers are little-endian.

    header       MAGIC, table size, block count, CRC-32 of the table and block index
    table        the shard's rANS frequency for each token id, as zlib-compressed uint32
    block index  one BLOCK_INDEX_DTYPE record per block
    blocks       one DOCUMENT_DTYPE record per document, then the rANS-encoded token ids

Each block holds whole documents and depends only on the frequency table, so blocks can be decoded
in any order and on different machines.
"""

import struct
import zlib
from collections.abc import Sequence
from typing import BinaryIO, NamedTuple

import numpy as np

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.tokens.rans import CorruptData, FrequencyTable

MAGIC = b"RANSTOK1"
HEADER = struct.Struct("<8sIII")
BLOCK_INDEX_DTYPE = np.dtype(
    [
        ("offset", "<u8"),
        ("size", "<u8"),
        ("n_docs", "<u4"),
        ("n_tokens", "<u8"),
        ("crc32", "<u4"),
    ]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class Block(NamedTuple):
    documents: np.ndarray
    ids: np.ndarray


def write_shard(file: BinaryIO, blocks: Sequence[Block]) -> None:
    vocab_size = max(int(block.ids.max()) for block in blocks) + 1
    table = FrequencyTable.from_counts(
        sum(np.bincount(b.ids, minlength=vocab_size) for b in blocks)
    )
    payloads = [block.documents.tobytes() + table.encode(block.ids) for block in blocks]
    offsets = lengths_to_offsets([len(payload) for payload in payloads])
    index_entries = [
        (
            offset,
            len(payload),
            len(block.documents),
            len(block.ids),
            zlib.crc32(payload),
        )
        for offset, payload, block in zip(offsets, payloads, blocks)
    ]
    compressed_table = zlib.compress(table.frequencies.astype("<u4").tobytes())
    metadata = compressed_table + np.array(index_entries, BLOCK_INDEX_DTYPE).tobytes()
    for section in (
        HEADER.pack(MAGIC, len(compressed_table), len(blocks), zlib.crc32(metadata)),
        metadata,
        *payloads,
    ):
        file.write(section)


class ShardReader:
    """Reads a shard's frequency table and block index eagerly, and its blocks on demand."""

    def __init__(self, file: BinaryIO) -> None:
        header = file.read(HEADER.size)
        if len(header) < HEADER.size or not header.startswith(MAGIC):
            raise CorruptData("this is not a token file")
        _, table_size, n_blocks, checksum = HEADER.unpack(header)
        metadata = _verify_checksum(
            file.read(table_size + n_blocks * BLOCK_INDEX_DTYPE.itemsize), checksum
        )
        self._table = FrequencyTable(
            np.frombuffer(zlib.decompress(metadata[:table_size]), "<u4")
        )
        self.checkpoints = np.frombuffer(metadata, BLOCK_INDEX_DTYPE, offset=table_size)
        self._file = file
        self._first_block = HEADER.size + len(metadata)

    def block(self, block_id: int) -> Block:
        offset, size, n_docs, n_tokens, checksum = self.checkpoints[block_id].item()
        self._file.seek(self._first_block + offset)
        payload = _verify_checksum(self._file.read(size), checksum)
        documents = np.frombuffer(payload, DOCUMENT_DTYPE, n_docs)
        return Block(
            documents, self._table.decode(payload[documents.nbytes :], n_tokens)
        )


def _verify_checksum(data: bytes, checksum: int) -> bytes:
    if zlib.crc32(data) != checksum:
        raise CorruptData("the checksum does not match")
    return data
