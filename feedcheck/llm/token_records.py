"""Store token ids in files of length-delimited records, with an offset index for random access.

A dataset is a directory. `records/` holds the data files, whose names sort in doc_id order. `index/`
is a Parquet table of (doc_id, start, n_tokens, file, offset, length), where `start` is the token count of
all earlier records. The index is written last, so a complete index means a complete dataset.

See `framing` for the record format. A payload is the doc_id (8 bytes), a doc_id presence flag (1 byte), the
token id width (1 byte: 2 if all the record's ids fit in 16 bits, otherwise 4), and the ids, all little-endian.

Tasks access the files through `pyarrow.fs`: a shared mount, HDFS, S3, GCS or Azure.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from feedcheck.llm.arrays import group_offsets
from feedcheck.llm.framing import frame_records, unframe_records
from feedcheck.llm.tasks import (
    SLICE_BYTES,
    materialize_and_free_shuffle,
    ship_library,
    slice_by_size,
    text_slices,
)
from feedcheck.llm.token_ids import Encoder
from feedcheck.sources.files import Location

_HEADER = struct.Struct("<q?B")
_ENCODE_SLICE_BYTES = 4 << 20


def write_token_records(
    documents: DataFrame, dataset_dir: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, write one record per row in doc_id order, and return the index.

    Writes one file per shuffle partition. A null or empty text is encoded as just `end_id`. Duplicate
    rows each get a record, rows with the same doc_id are ordered by text hash, and null ids sort last.
    Raises `FileExistsError` if `dataset_dir` is not empty.
    """
    spark = documents.sparkSession
    root = Location(spark, dataset_dir)
    if root.names():
        raise FileExistsError(dataset_dir)
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"))
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Range partitioning cannot split equal keys, so add the source partition id to spread heavily duplicated rows.
    sorted_df = (
        documents.select(
            col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    index_df = materialize_and_free_shuffle(
        sorted_df.mapInArrow(
            partial(_write_partition, root.absolute(), encoder, end_id),
            "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint, part int",
        )
    )
    token_totals = dict(index_df.groupBy("part").sum("n_tokens").collect())
    partition_offsets = accumulate(
        (
            token_totals.get(partition_id, 0)
            for partition_id in range(max(token_totals, default=0))
        ),
        initial=0,
    )
    global_start = expr(
        f"array({', '.join(f'{offset}L' for offset in partition_offsets)})"
    )[col("part")] + col("start")
    index_df.withColumn("start", global_start).drop("part").write.parquet(
        (root / "index").path
    )
    return read_index(spark, dataset_dir)


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the offset index of a dataset."""
    return spark.read.parquet((Location(spark, dataset_dir) / "index").path)


def shuffle_index(index_df: DataFrame, seed: int) -> DataFrame:
    """Return the index in a pseudo-random order determined by `seed`. Only index entries are moved, not records."""
    return index_df.orderBy(xxhash64(lit(seed), "start"), "start")


def read_token_records(index_df: DataFrame, dataset_dir: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for each entry of `index_df`, in order. The index may be filtered or shuffled.

    `ids` is a binary column of little-endian unsigned 32-bit integers. Every record's checksums are verified,
    and a corrupt record fails the job.
    """
    ship_library(index_df.sparkSession)
    return index_df.select("start", "file", "offset", "length").mapInArrow(
        partial(_read_entries, Location(index_df.sparkSession, dataset_dir).absolute()),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def verify_token_records(index_df: DataFrame, dataset_dir: str) -> DataFrame:
    """Read the records back and return (doc_id, start, n_tokens, ids_crc32), where ids_crc32 is a plain CRC-32 of `ids`."""
    return read_token_records(index_df, dataset_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _records_folder(root: str) -> tuple[FileSystem, str]:
    if root.startswith("file:"):
        return LocalFileSystem(), f"{root.removeprefix('file:')}/records"
    return FileSystem.from_uri(f"{root}/records".replace("s3a://", "s3://"))


def _write_partition(
    root: str, encoder: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a unique temporary file, then rename it. Retries are idempotent: each writes the same bytes."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], _ENCODE_SLICE_BYTES)
    )
    chunk = next(chunks, None)
    if chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    fs, records_dir = _records_folder(root)
    file_name = f"part-{partition_id:08d}.tfrecord"
    temp_path = f"{records_dir}/.{uuid4().hex}.draft"
    fs.create_dir(records_dir)
    tokens_written = 0
    with fs.open_output_stream(temp_path) as stream:
        while chunk is not None:
            ids, token_offsets = encoder.value.encode(chunk["text"])
            ids, token_offsets = np.insert(
                ids, token_offsets[1:], end_id
            ), token_offsets + np.arange(len(token_offsets))
            records = frame_records(
                list(
                    map(
                        _serialize,
                        chunk["doc_id"].to_pylist(),
                        np.split(ids, token_offsets[1:-1]),
                    )
                )
            )
            byte_offsets = group_offsets(list(map(len, records))) + stream.tell()
            stream.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": tokens_written + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "file": pa.repeat(file_name, len(chunk)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "part": np.full(len(chunk), partition_id, np.int32),
                }
            )
            tokens_written += len(ids)
            chunk = next(chunks, None)
    fs.move(temp_path, f"{records_dir}/{file_name}")


def _read_entries(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = _records_folder(root)
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            byte_ranges = list(
                zip(
                    *(
                        batch[name][row_slice].to_pylist()
                        for name in ("file", "offset", "length")
                    )
                )
            )
            doc_ids, ids = zip(
                *map(
                    _deserialize,
                    unframe_records(
                        _read_byte_ranges(fs, records_dir, byte_ranges), byte_ranges
                    ),
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][row_slice],
                    "n_tokens": list(map(len, ids)),
                    "ids": [sequence.astype("<u4").tobytes() for sequence in ids],
                }
            )


def _read_byte_ranges(
    fs: FileSystem, records_dir: str, byte_ranges: list[tuple[str, int, int]]
) -> list[bytes]:
    """Read each (file, offset, length) range, opening each file once and coalescing adjacent ranges into one read."""
    bytes_by_range = {}
    for file_name, file_ranges in groupby(
        sorted(set(byte_ranges)), key=lambda byte_range: byte_range[0]
    ):
        offsets, lengths = np.array([byte_range[1:] for byte_range in file_ranges]).T
        gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
        with fs.open_input_file(f"{records_dir}/{file_name}") as file:
            for run_offsets, run_lengths in zip(
                np.split(offsets, gaps), np.split(lengths, gaps)
            ):
                reader = pa.BufferReader(
                    file.read_at(int(run_lengths.sum()), int(run_offsets[0]))
                )
                for offset, length in zip(run_offsets.tolist(), run_lengths.tolist()):
                    bytes_by_range[file_name, offset, length] = reader.read(length)
    return [bytes_by_range[byte_range] for byte_range in byte_ranges]


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        _HEADER.pack(doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEADER.size
    )
