"""Write and read a corpus as compressed token shards ordered by document id.

Each task attempt writes uniquely named files, which become visible to readers only once Spark
commits the manifest that lists them. A lost executor can therefore leave orphaned files, but cannot
corrupt the dataset.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from cardsift import session
from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.tokens.bpe import load_encoder
from cardsift.llm.tokens.shard_format import (
    DOCUMENT_DTYPE,
    Block,
    ShardReader,
    write_shard,
)
from cardsift.llm.tokens.units import UnitEncoder
from cardsift.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    iter_rows,
    slice_batches,
)
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.sources import storage
from cardsift.sources.direct import locate, resolve_arrow_path
from cardsift.sources.workspace import materialize, tidying

MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, block int, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    block_bytes: int = SLICE_BYTES,
    blocks_per_file: int = 16,
) -> None:
    """Tokenize `text`, append `eos_id` to each document, and write shards ordered by `doc_id`.

    Each block holds about `block_bytes` of text, though a very long text produces a larger block.
    Null text is treated as empty and encodes to just `eos_id`. Null ids sort last, and all rows with
    duplicate ids are written. Other columns are ignored. Empty input gives an empty manifest.
    `output_dir` must not already exist.
    """
    spark = docs.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    uri, storage_options = locate(spark, output_dir)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_arrow_path(uri, storage_options)
        filesystem.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        encoder = load_encoder(tokenizer_json.value)
        blocks = _encode_blocks(
            slice_batches(batches, "text", block_bytes), encoder, eos_id
        )
        for shard_id, shard_blocks in enumerate(batched(blocks, blocks_per_file)):
            file_name = (
                f"tokens-{partition_id:07}-{shard_id:06}-{uuid.uuid4().hex}.rans"
            )
            with filesystem.open_output_stream(storage.join(path, file_name)) as file:
                write_shard(file, shard_blocks)
            yield _build_manifest_batch(file_name, shard_blocks)

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with tidying():
        written_blocks = materialize(
            map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA)
        )
        manifest = with_exclusive_prefix_sum(
            written_blocks, ["file", "block"], col("n_tokens"), "start"
        )
        manifest.write.parquet(storage.join(output_dir, MANIFEST))


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    with_ids: bool = True,
    doc_ids: tuple[int, int] | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `ids_crc32`.

    The token `ids` are included if `with_ids` is true. Blocks are decoded in parallel and validated;
    corrupt data raises an error. If `doc_ids` gives an inclusive (min, max) range, only blocks that
    may contain those documents are read.
    """
    uri, storage_options = locate(spark, input_dir)

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_arrow_path(uri, storage_options)
        for file_name, manifest_rows in groupby(iter_rows(batches), itemgetter(0)):
            with filesystem.open_input_file(storage.join(path, file_name)) as file:
                reader = ShardReader(file)
                for _, block_id, start in manifest_rows:
                    yield _build_document_batch(reader.block(block_id), start, with_ids)

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        storage.join(input_dir, MANIFEST)
    )
    if doc_ids:
        meets_lower_bound = col("last_doc_id").isNull() | (
            col("last_doc_id") >= doc_ids[0]
        )
        manifest = manifest.filter(
            meets_lower_bound & (col("first_doc_id") <= doc_ids[1])
        )
    partitioned = manifest.repartitionByRange(
        session.get_shuffle_partitions(spark), "start"
    )
    blocks_to_read = partitioned.sortWithinPartitions("start").select(
        "file", "block", "start"
    )
    docs = map_batches(
        blocks_to_read,
        read_partition,
        _DOCUMENTS_SCHEMA + ", ids array<int>" * with_ids,
    )
    return docs.filter(col("doc_id").between(*doc_ids)) if doc_ids else docs


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], encoder: UnitEncoder, eos_id: int
) -> Iterator[Block]:
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        documents = np.empty(batch.num_rows, DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets) + 1
        yield Block(documents, np.insert(ids, offsets[1:], eos_id))


def _doc_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"], pa.int64(), mask=~documents["has_id"])


def _build_manifest_batch(file_name: str, blocks: tuple[Block, ...]) -> pa.RecordBatch:
    columns = {
        "file": [file_name] * len(blocks),
        "block": np.arange(len(blocks), dtype=np.int32),
        "first_doc_id": _doc_ids(np.array([block.documents[0] for block in blocks])),
        "last_doc_id": _doc_ids(np.array([block.documents[-1] for block in blocks])),
        "n_tokens": [len(block.ids) for block in blocks],
    }
    return pa.record_batch(columns)


def _build_document_batch(block: Block, start: int, with_ids: bool) -> pa.RecordBatch:
    offsets = lengths_to_offsets(block.documents["n_tokens"])
    columns = {
        "doc_id": _doc_ids(block.documents),
        "start": start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids_crc32": [
            zlib.crc32(block.ids[begin:end]) for begin, end in zip(offsets, offsets[1:])
        ],
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            offsets.astype(np.int32), block.ids.view("<i4")
        )
    return pa.record_batch(columns)
