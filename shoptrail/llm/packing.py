"""Pack documents into training sequences that each match the target source mixture.

Each source's tokens form a queue, and deficit round-robin fills one sequence per round. Rounds are
partitioned into lanes with a fixed number of sequences. Every token is routed directly to its
lane, and each lane starts from the previous lane's final deficits. The result is identical to a
sequential pass, at the cost of one shuffle with equally sized groups.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.blocks import (
    binary_slices,
    lengths_to_offsets,
    flatten_bytes,
    iter_text_blocks,
)
from shoptrail.llm.documents import doc_id, valid_utf8_text
from shoptrail.llm.round_robin import RoundRobin, order_by_exhaustion
from shoptrail.llm.tokenizing import Vocabulary
from shoptrail.workspace import materialize

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_LANE = 256
MAX_SOURCES = 10_000
# Sized so that each task writes a file of about 128 MB before compression.
TOKENS_PER_TASK = 32_000_000

_LONG = pa.int64()
_QUEUED_SCHEMA = pa.schema(
    {"doc_id": _LONG, "source": pa.string(), "part": pa.int32()}
    | {"place": _LONG, "doc_tokens": _LONG, "ids": pa.binary()}
)
_ROUTED_SCHEMA = pa.schema(
    dict.fromkeys(("lane", "queue", "place", "doc_id", "start", "doc_tokens"), _LONG)
    | {"ids": pa.binary()}
)
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), _LONG)
    | {"source": pa.string()}
)
_SEQUENCES_SCHEMA = pa.schema(
    {"sequence_id": _LONG, "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)


def _enqueue(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents and record their token offsets (``place``) per source and partition.

    The partition id (``part``) comes from the task that computes the offsets. A
    ``spark_partition_id`` column would not work: for an in-memory table, Spark evaluates it before
    distributing the rows to tasks.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        tokens_by_source = Counter()
        partition_id = TaskContext.get().partitionId()
        for block in iter_text_blocks(batches):
            ids, bounds = encoder.encode(block["text"])
            lengths, offsets = np.diff(bounds).tolist(), []
            for source, length in zip(
                block["source"].to_pylist(), lengths, strict=True
            ):
                offsets.append(tokens_by_source[source])
                tokens_by_source[source] += length
            key_columns = [
                block["doc_id"],
                block["source"],
                [partition_id] * len(offsets),
                offsets,
            ]
            columns = [*key_columns, lengths, binary_slices(ids, bounds)]
            yield pa.record_batch(columns, schema=_QUEUED_SCHEMA)

    texts = docs.select(
        doc_id(), col("source").cast("string").alias("source"), valid_utf8_text()
    )
    return materialize(
        texts.mapInArrow(encode_batches, from_arrow_schema(_QUEUED_SCHEMA)),
        "token-queues",
    )


def _compute_partition_offsets(queued_docs: DataFrame) -> DataFrame:
    """Compute each partition's starting token offset in each source's queue."""
    running_total = F.sum("tokens").over(Window.partitionBy("source").orderBy("part"))
    partition_sizes = queued_docs.groupBy("source", "part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    return materialize(
        partition_sizes.withColumn("begin", running_total - col("tokens")),
        "queue-parts",
    )


@dataclass(frozen=True)
class _LaneSchedule:
    """Corpus-wide packing schedule, from which each task computes only the range it needs."""

    sources: list[str | None]
    schedule: RoundRobin
    length: int
    lane_slots: int
    dtype: np.dtype
    pad_id: int

    def _lane_of(self, queue: int, offset: int) -> tuple[int, range]:
        """Return the lane for a queue offset, and the offsets it covers from that offset onward."""
        lane = (self.schedule.slots_until(queue, offset + 1) - 1) // self.lane_slots
        end_offsets, _ = self.schedule.state((lane + 1) * self.lane_slots)
        return lane, range(offset, end_offsets[queue])

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each document to its lane, splitting documents that span multiple lanes."""
        queue_by_source = {source: queue for queue, source in enumerate(self.sources)}
        lane_cache = [(0, range(0))] * len(self.sources)
        bytes_per_token = self.dtype.itemsize
        for batch in batches:
            routed_rows = []
            for document_id, source, offset, doc_tokens, ids in zip(
                *batch.to_pydict().values(), strict=True
            ):
                queue, start = queue_by_source[source], 0
                while start < doc_tokens:
                    if offset + start not in lane_cache[queue][1]:
                        lane_cache[queue] = self._lane_of(queue, offset + start)
                    lane, offset_range = lane_cache[queue]
                    end = min(doc_tokens, offset_range.stop - offset)
                    chunk = ids[start * bytes_per_token : end * bytes_per_token]
                    routed_rows.append(
                        (
                            lane,
                            queue,
                            offset + start,
                            document_id,
                            start,
                            doc_tokens,
                            chunk,
                        )
                    )
                    start = end
            yield pa.RecordBatch.from_struct_array(
                pa.array(routed_rows, pa.struct(_ROUTED_SCHEMA))
            )

    def fill(self, docs: pa.Table) -> pa.Table:
        """Pack one lane's tokens into sequences according to the round-robin schedule."""
        docs = docs.sort_by([("queue", "ascending"), ("place", "ascending")])
        data, byte_bounds = flatten_bytes(docs["ids"].combine_chunks())
        tokens = data.view(self.dtype)
        doc_bounds = byte_bounds // self.dtype.itemsize
        first_slot = docs["lane"][0].as_py() * self.lane_slots
        allocations = np.array(
            self.schedule.rounds(first_slot, first_slot + len(tokens), self.length)
        )

        # Tokens are ordered by queue. Split into pieces at every document or allocation boundary.
        allocation_bounds = lengths_to_offsets(allocations.T.ravel())
        piece_bounds = np.union1d(doc_bounds, allocation_bounds)
        sequence_indices = (
            np.searchsorted(allocation_bounds, piece_bounds[:-1], "right") - 1
        ) % len(allocations)
        order = np.argsort(sequence_indices, kind="stable")
        starts = piece_bounds[:-1][order]
        lengths = np.diff(piece_bounds)[order]
        doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
        piece_metadata = (
            docs.drop_columns("ids").take(doc_indices).combine_chunks().to_batches()[0]
        )
        fields = [
            piece_metadata["doc_id"],
            pa.array(
                piece_metadata["start"].to_numpy() + starts - doc_bounds[doc_indices]
            ),
            pa.array(lengths),
            piece_metadata["doc_tokens"],
            pa.array(lengths_to_offsets(lengths)[:-1] % self.length),
            pa.array(self.sources, pa.string()).take(piece_metadata["queue"]),
        ]
        pieces = pa.StructArray.from_arrays(fields, type=_PIECE_TYPE)
        packed, _ = flatten_bytes(binary_slices(tokens, piece_bounds).take(order))
        padded = np.full(len(allocations) * self.length, self.pad_id, "<u4")
        padded[: len(tokens)] = packed.view(self.dtype)
        columns = [
            first_slot // self.length + np.arange(len(allocations)),
            binary_slices(padded, np.arange(len(allocations) + 1) * self.length),
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(sequence_indices)).astype(np.int32),
                pieces,
            ),
        ]
        return pa.table(columns, schema=_SEQUENCES_SCHEMA)


def _build_schedule(
    partition_offsets: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_sources: int,
) -> tuple[list[str | None], RoundRobin]:
    source_totals = (
        partition_offsets.groupBy("source")
        .sum("tokens")
        .orderBy("source")
        .take(max_sources + 1)
    )
    if len(source_totals) > max_sources:
        raise ValueError(
            f"a mixture has at most {max_sources} sources; group them first"
        )
    sizes = [size for _, size in source_totals]
    source_weights = (
        sizes
        if weights is None
        else [weights.get(source, 0) for source, _ in source_totals]
    )
    if not all(weight > 0 for weight in source_weights):
        raise ValueError("every source needs a positive weight")
    order = order_by_exhaustion(source_weights, sizes)
    schedule = RoundRobin([source_weights[q] for q in order], [sizes[q] for q in order])
    return [source_totals[q]["source"] for q in order], schedule


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    lane_sequences: int = SEQUENCES_PER_LANE,
    max_sources: int = MAX_SOURCES,
    pad_id: int | None = None,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` (little-endian uint32) and ``pieces``.

    Every token is packed exactly once, and every sequence has exactly ``length`` ids. Only the last
    sequence is padded, using ``pad_id`` (the end token id by default). Pieces exclude the padding.

    Sources contribute in proportion to their ``weights`` until they are exhausted. Weights default
    to each source's token count, so no source runs out early. Having more than ``max_sources``
    sources raises ``ValueError``. Documents keep their input order within each source.

    Null or empty text is encoded as just the end token, and a long text spans as many sequences as
    needed. Null is a valid source. Every row is a separate document, even if it is a duplicate or
    has a null id. Ties between sources are broken by name. Other columns are ignored, and empty
    input yields empty output.
    """
    queued_docs = _enqueue(docs, vocabulary)
    partition_offsets = _compute_partition_offsets(queued_docs)
    sources, schedule = _build_schedule(partition_offsets, weights, max_sources)
    pad_id = vocabulary.end_id if pad_id is None else pad_id
    lane_schedule = _LaneSchedule(
        sources, schedule, length, length * lane_sequences, vocabulary.dtype, pad_id
    )
    join_condition = queued_docs["source"].eqNullSafe(partition_offsets["source"]) & (
        queued_docs["part"] == partition_offsets["part"]
    )
    queue_offset = (col("begin") + col("place")).alias("place")
    default_parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(-(-schedule.total // TOKENS_PER_TASK), default_parallelism)
    return (
        queued_docs.join(partition_offsets, join_condition)
        .select("doc_id", queued_docs["source"], queue_offset, "doc_tokens", "ids")
        .mapInArrow(lane_schedule.route, from_arrow_schema(_ROUTED_SCHEMA))
        .repartition(num_partitions, "lane")
        .groupBy("lane")
        .applyInArrow(
            lambda lane_docs: lane_schedule.fill(lane_docs),
            from_arrow_schema(_SEQUENCES_SCHEMA),
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids``, document ``start`` and sequence ``offset``.

    Rows are emitted sequence by sequence, in offset order.
    """
    ids = substring("ids", col("offset") * 4 + 1, col("length") * 4)
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", ids
    )
