"""Read and write token ids as length-delimited records, with an index for random access.

Each record has the following little-endian layout::

    uint64   payload length
    uint32   masked CRC-32 of the eight length bytes
    payload  int64 document id, uint8 has-id flag, uint8 bytes per token id, token ids
    uint32   masked CRC-32 of the payload

Checksums are masked so they remain reliable for data with embedded checksums. A dataset is a
directory with shard files under ``shards`` and a Parquet table of offsets under ``index``. The
index is written last, so its presence indicates that the dataset is complete.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.blocks import (
    BLOCK_BYTES,
    binary_slices,
    lengths_to_offsets,
    iter_text_blocks,
)
from shoptrail.llm.documents import doc_id, text_hash, valid_utf8_text
from shoptrail.llm.tokenizing import Vocabulary
from shoptrail.operators.shaping import repartition_by_keys
from shoptrail.sources.folders import HadoopFolder
from shoptrail.workspace import materialize

_MASK_OFFSET = 0xA282EAD8
_LENGTH, _CHECKSUM, _DOCUMENT = "<Q", "<I", "<q?B"
_HEAD_BYTES, _TAIL_BYTES = 12, 4

_LONG = pa.int64()
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "shard", "offset", "size", "start", "n_tokens"), _LONG)
)
_RECORDS_SCHEMA = pa.schema({"doc_id": _LONG, "start": _LONG, "ids": pa.binary()})


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def frame_record(document: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids as a framed record."""
    header = struct.pack(_DOCUMENT, document or 0, document is not None, ids.itemsize)
    payload = header + ids.tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Parse a complete record into its document id and token ids. Raise ValueError if corrupt."""
    payload = record[_HEAD_BYTES:-_TAIL_BYTES]
    length = struct.pack(_LENGTH, len(payload))
    if record[:_HEAD_BYTES] != length + _masked_checksum(length):
        raise ValueError("a record is cut short or its length is damaged")
    if record[-_TAIL_BYTES:] != _masked_checksum(payload):
        raise ValueError("a record does not match its checksum")
    document_id, has_id, bytes_per_token = struct.unpack_from(_DOCUMENT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_DOCUMENT)
    )
    return document_id if has_id else None, ids


def _shards_uri(spark: SparkSession, path: str) -> str:
    """Return a PyArrow-compatible URI for the shard directory."""
    return re.sub(r"^s3a:", "s3:", HadoopFolder(spark, path).uri_of("shards"))


def _shard_file(shard_dir: str, shard_id: int) -> str:
    return f"{shard_dir}/{shard_id:06d}.records"


def _write_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index, with ``start`` relative to the shard.

    Data goes to a temporary file that is renamed on completion. All task attempts for a partition
    write identical bytes, so it does not matter which one finishes last.
    """
    blocks = iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    fs, shard_dir = FileSystem.from_uri(uri)
    encoder = vocabulary.encoder()
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{shard_dir}/_attempt-{uuid.uuid4().hex}"
    token_offset = 0
    with fs.open_output_stream(temp_path) as output:
        for block in chain([first_block], blocks):
            ids, bounds = encoder.encode(block["text"])
            doc_ids = block["doc_id"].to_pylist()
            records = list(map(frame_record, doc_ids, np.split(ids, bounds[1:-1])))
            sizes = np.array([len(record) for record in records])
            offsets = output.tell() + lengths_to_offsets(sizes)[:-1]
            output.write(b"".join(records))
            index_cols = [
                [shard_id] * len(records),
                offsets,
                sizes,
                token_offset + bounds[:-1],
                np.diff(bounds),
            ]
            yield pa.record_batch([block["doc_id"], *index_cols], schema=_INDEX_SCHEMA)
            token_offset += len(ids)
    fs.move(temp_path, _shard_file(shard_dir, shard_id))


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shards: int | None = None
) -> None:
    """Write one record per row to the new directory ``path``, in ascending ``doc_id`` order.

    Each text becomes one record regardless of length; null or empty text encodes to just the
    end-of-document token. Null ids sort first. Duplicate rows are preserved, and ties on id are
    broken by text hash. Other columns are ignored, and empty input produces an empty index. If
    ``shards`` is omitted, Spark chooses the number of shards.
    """
    spark = docs.sparkSession
    output_dir = HadoopFolder(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder("shards")
    uri = _shards_uri(spark, path)
    sort_keys = ("doc_id", "text_hash")
    shard_index = (
        docs.select(doc_id(), valid_utf8_text(), text_hash())
        .repartitionByRange(*([shards] if shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, vocabulary, uri),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )
    index = materialize(shard_index, "record-offsets")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    (
        index.join(shard_totals.select("shard", shard_start.alias("before")), "shard")
        .withColumn("start", col("before") + col("start"))
        .select(*_INDEX_SCHEMA.names)
        .write.parquet(output_dir.path_of("index"))
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``shard``, ``offset``, ``size``, ``start`` and ``n_tokens``.

    ``offset`` and ``size`` are in bytes. ``start`` is the token count of all preceding records.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def _iter_contiguous_ranges(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield index slices that are contiguous within a shard, so each needs only one read."""
    shards, offsets, sizes = (
        index[name].to_numpy() for name in ("shard", "offset", "size")
    )
    has_gap = (np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1])
    split_points = np.flatnonzero(has_gap | (np.diff(offsets // BLOCK_BYTES) != 0)) + 1
    for start, end in pairwise([0, *split_points, index.num_rows]):
        yield index.slice(start, end - start)


def _read_range(
    fs: FileSystem, shard_dir: str, index_slice: pa.RecordBatch
) -> pa.RecordBatch:
    bounds = lengths_to_offsets(index_slice["size"].to_numpy())
    with fs.open_input_file(
        _shard_file(shard_dir, index_slice["shard"][0].as_py())
    ) as shard:
        data = shard.read_at(bounds[-1], index_slice["offset"][0].as_py())
    doc_ids, ids = zip(
        *(parse_record(data[a:b]) for a, b in pairwise(bounds)), strict=True
    )
    values = binary_slices(
        np.concatenate(ids, dtype="<u4"), lengths_to_offsets(list(map(len, ids)))
    )
    return pa.record_batch(
        [doc_ids, index_slice["start"], values], schema=_RECORDS_SCHEMA
    )


def fetch_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch ``doc_id``, ``start`` and ``ids`` for the given index rows, preserving their order.

    ``ids`` contains little-endian uint32 values. A checksum mismatch fails the job.
    """
    uri = _shards_uri(index.sparkSession, path)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = FileSystem.from_uri(uri)
        for index_slice in chain.from_iterable(map(_iter_contiguous_ranges, batches)):
            yield _read_range(fs, shard_dir, index_slice)

    return index.select(*_INDEX_SCHEMA.names).mapInArrow(
        fetch_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in large sequential reads, or individually in random order given a seed."""
    index = read_index(spark, path)
    if shuffle_seed is None:
        block_id = floor(col("offset") / BLOCK_BYTES)
        index = repartition_by_keys(index, "shard", block_id).sortWithinPartitions(
            "shard", "offset"
        )
    else:
        shuffle_key = xxhash64(lit(shuffle_seed), "start")
        index = repartition_by_keys(index, shuffle_key).sortWithinPartitions(
            shuffle_key
        )
    return fetch_records(index, path)
