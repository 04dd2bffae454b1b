"""Tests for record framing, token IDs and token datasets. All record corruption here is synthetic."""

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
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from feedcheck.llm import queries, token_ids
from feedcheck.llm.framing import (
    CorruptRecordError,
    crc32c,
    frame_records,
    unframe_records,
)
from feedcheck.llm.token_ids import Encoder
from feedcheck.llm.token_records import (
    read_index,
    read_token_records,
    shuffle_index,
    write_token_records,
)
from feedcheck.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.tokenizer_path(queries.RECORD_TOKENIZER)


def get_reference_token_ids(tokenizer_path: str, texts: list) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


@given(
    st.lists(st.binary(max_size=5) | st.binary(min_size=120, max_size=700), max_size=5)
)
@settings(deadline=None, max_examples=40)
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]


def test_framing_uses_tfrecord_layout_and_detects_corruption():
    def pack_masked_crc(message: bytes) -> bytes:
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % (1 << 32))

    length_bytes = struct.pack("<Q", 3)
    (record,) = frame_records([b"abc"])
    assert record == length_bytes + pack_masked_crc(
        length_bytes
    ) + b"abc" + pack_masked_crc(b"abc")
    assert unframe_records([record], ["here"]) == [b"abc"]
    for offset in range(len(record)):
        for corrupt_record in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError, match="here"):
                unframe_records([corrupt_record], ["here"])


@pytest.mark.parametrize("name", [queries.RECORD_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_FRAGMENTS", 500)
    tokenizer_path = queries.tokenizer_path(name)
    rng = random.Random(11)
    parts = [*"   \n\t\r\x1c\x85\xa0\u2003\u3000aB's.,!1é中", "'ll", "<|endoftext|>"]
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(tokenizer_path, texts)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_records_round_trip_in_file_and_shuffled_order(
    spark, tmp_path, tokenizer_file, end_id
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_words(seed, 30)) for seed in range(80)),
                "long text " * 100_000,
            ],
            -9,
        )
    ]
    rows += [*[(500, "repeated")] * 40, (None, "no id")]
    output_dir = str(tmp_path / "token set")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = write_token_records(
            make_documents_df(spark, rows), output_dir, tokenizer_file, end_id
        )
    sequences = [
        [*ids, end_id]
        for ids in get_reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    start_offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, start_offsets, sequences)
    ]

    def read_records(entries_df) -> list[tuple]:
        records = read_token_records(entries_df, output_dir).collect()
        return [
            (*record[:3], np.frombuffer(record.ids, "<u4").tolist())
            for record in records
        ]

    assert read_records(index_df.orderBy("file", "offset")) == expected
    shuffled = read_records(shuffle_index(read_index(spark, output_dir), seed=1))
    assert (
        shuffled != expected
        and sorted(shuffled, key=lambda record: record[1]) == expected
    )
    file_sizes = {
        file.name: file.stat().st_size for file in Path(output_dir, "records").iterdir()
    }
    assert len(file_sizes) > 1 and file_sizes == dict(
        index_df.groupBy("file").sum("length").collect()
    )


def test_read_rejects_corrupt_file_and_write_rejects_existing_dataset(
    spark, tmp_path, tokenizer_file
):
    docs_df = make_documents_df(spark, [(1, "some text")])
    output_dir = str(tmp_path)
    index_df = write_token_records(docs_df, output_dir, tokenizer_file, 2)
    (record_file,) = (tmp_path / "records").iterdir()
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(index_df, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, output_dir, tokenizer_file, 2)


def test_empty_input_produces_empty_dataset(spark, tmp_path, tokenizer_file):
    index_df = write_token_records(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file, 2
    )
    assert read_token_records(index_df, str(tmp_path)).collect() == []


def test_report_matches_reference_tokenizer(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    sequences = [
        np.array([*ids, 2], "<u4")
        for ids in get_reference_token_ids(tokenizer_file, texts)
    ]
    lengths = list(map(len, sequences))
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, sequences)
    )
    assert collect_sorted_tuples(queries.token_records(spark, sample_dir)) == list(
        expected
    )
