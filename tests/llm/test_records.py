"""Tests for token records: round trips, binary format and corruption detection."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shoptrail.llm.records import (
    _write_shard,
    fetch_records,
    frame_record,
    parse_record,
    read_index,
    read_records,
    write_records,
)
from shoptrail.llm.tokenizing import Vocabulary, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import rows, sort_rows

DOCS = [
    *EDGE_CASE_DOCS,
    (7, "same id"),
    *((n * 37 % 101 + 20, generate_text(n, n)) for n in range(101)),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def dataset(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space é"
    write_records(make_documents_df(spark, DOCS), vocabulary, str(path), shards=4)
    return path


def test_documents_round_trip_in_doc_id_order(spark, dataset):
    records = sorted(
        collect_records(read_records(spark, str(dataset))), key=lambda row: row["start"]
    )
    ids = [tuple(np.frombuffer(row["ids"], "<u4").tolist()) for row in records]
    assert [(row["doc_id"],) for row in records] == sort_rows(doc[:1] for doc in DOCS)
    assert [row["start"] for row in records] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = ((doc[0], (*tokenizer.encode(doc[1] or "").ids, 1)) for doc in DOCS)
    assert Counter(
        zip((row["doc_id"] for row in records), ids, strict=True)
    ) == Counter(expected)


def test_shards_can_be_scanned_without_index(spark, dataset):
    def masked_crc32(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    entries = []
    for file in (dataset / "shards").iterdir():
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            length, length_crc = struct.unpack_from("<QI", data, offset)
            payload, payload_crc = struct.unpack_from(f"<{length}sI", data, offset + 12)
            assert (length_crc, payload_crc) == (
                masked_crc32(data[offset : offset + 8]),
                masked_crc32(payload),
            )
            entries.append((int(file.stem), offset, length + 16))
            offset += length + 16
    assert sorted(entries) == rows(
        read_index(spark, str(dataset)), "shard", "offset", "size"
    )
    assert len({shard for shard, *_ in entries}) == 4


def test_shuffled_reads_and_point_lookups(spark, dataset):
    path = str(dataset)
    ordered = sorted(
        collect_records(read_records(spark, path)), key=lambda row: row["start"]
    )
    shuffled = collect_records(read_records(spark, path, shuffle_seed=1))
    assert sorted(shuffled, key=lambda row: row["start"]) == ordered != shuffled
    assert collect_records(read_records(spark, path, 1)) == shuffled
    assert collect_records(read_records(spark, path, 2)) != shuffled
    fetched_df = fetch_records(read_index(spark, path).filter("doc_id = 50"), path)
    assert collect_records(fetched_df) == [
        row for row in ordered if row["doc_id"] == 50
    ]


def test_parse_record_detects_bit_flips_and_truncation():
    record = frame_record(5, np.arange(6, dtype="<u2"))
    assert parse_record(record)[0] == 5
    for offset in range(len(record)):
        # Deliberately corrupt the record.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError, match="record"):
                parse_record(corrupted)


def test_read_fails_on_corrupt_shard(spark, vocabulary, tmp_path):
    write_records(
        make_documents_df(spark, DOCS[:5]), vocabulary, str(tmp_path), shards=1
    )
    shard = tmp_path / "shards" / "000000.records"
    # Deliberately corrupt the shard.
    shard.write_bytes(shard.read_bytes()[:-6] + bytes(6))
    with pytest.raises(PythonException, match="checksum"):
        read_records(spark, str(tmp_path)).collect()


def test_failed_task_attempt_leaves_no_shard(vocabulary, tmp_path, monkeypatch):
    batch = pa.record_batch({"doc_id": [1], "text": ["some text"]})

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    monkeypatch.setattr(TaskContext, "get", lambda: TaskContext)
    monkeypatch.setattr(TaskContext, "partitionId", lambda: 3)
    with pytest.raises(ConnectionError):
        list(_write_shard(yield_batch_then_fail(), vocabulary, tmp_path.as_uri()))
    assert not list(tmp_path.glob("*.records"))
    list(_write_shard(iter([batch]), vocabulary, tmp_path.as_uri()))
    assert parse_record((tmp_path / "000003.records").read_bytes())[0] == 1


def test_write_rejects_existing_dataset(spark, vocabulary, dataset):
    with pytest.raises(FileExistsError):
        write_records(make_documents_df(spark, DOCS[:1]), vocabulary, str(dataset))


def test_empty_input(spark, vocabulary, tmp_path):
    write_records(make_documents_df(spark, []), vocabulary, str(tmp_path))
    assert rows(read_records(spark, str(tmp_path))) == []
