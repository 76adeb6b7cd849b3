"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Frequent tokens get small ranks, and a rank takes one to four data bytes. The
byte counts of four ranks at a time form one control byte, kept apart from the
data, so that numpy decodes a whole block by looking the control bytes up in a
table of 256 rows.

The files are Parquet tables in one folder: ``ranks`` (token id at each rank)
and ``blocks`` (documents in ascending order of doc_id, some 250,000 ids a row).
Spark writes and commits them, so a lost executor leaves no half-written file,
and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.pieces import WordTokenizer, load_tokenizer, vocabulary
from clickwise.llm.tables import slices
from clickwise.session import stored
from clickwise.session import new_run_dir

BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = (
    "shard int, start_in_shard long, n_ids long, doc_ids array<long>, lengths array<int>, control binary, data binary"
)
BLOCK_TYPES = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "control": pa.binary(),
        "data": pa.binary(),
    }
)

#: Data bytes of the four values that each control byte describes: two bits a value, the lowest first.
VALUE_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned values below 2**32."""
    values = np.ascontiguousarray(values, dtype="<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_values`` wrote."""
    sizes = VALUE_BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every whole text, ``ids`` being little-endian 16-bit integers with ``end_id`` last."""

    if load_tokenizer(tokenizer_path).get_vocab_size() > 1 << 16 or not 0 <= end_id < 1 << 16:
        raise ValueError("token ids of more than 16 bits are not supported")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary(WordTokenizer, tokenizer_path)
        for part in slices(batches, "text"):
            ids, lengths = tokenizer.encode(part.column("text"))
            ids = np.insert(ids.astype("<u2"), np.cumsum(lengths), end_id)
            offsets = np.concatenate([[0], np.cumsum(lengths + 1)]) * 2
            packed = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(ids)]
            )
            yield pa.record_batch([part.column("doc_id"), packed], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def token_counts(tokens: DataFrame) -> DataFrame:
    """(token, n): how often each token id occurs in ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["token", "n"])

    return tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_id_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Tokenise the whole texts of ``documents`` and write their ids to ``folder``.

    Null texts count as empty and give the end id alone. Rows that share a
    doc_id stay separate documents next to each other; null ids come first. No
    rows give empty tables. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    tokens = stored(tokenized(documents, tokenizer_path, end_id), "token-ids")
    counts = token_counts(tokens).collect()  # at most one row for each of the vocabulary's 16-bit ids
    by_rank = np.array([r.token for r in sorted(counts, key=lambda r: (-r.n, r.token))], dtype=np.int32)
    ranks = np.zeros(1 << 16, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame([(r, int(t)) for r, t in enumerate(by_rank)], "rank int, token int").write.parquet(
        f"{folder}/ranks"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            control, data = encode_values(ranks[np.concatenate(parts)])
            row = [shard, start, held, doc_ids, lengths, control, data]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES.types)], schema=BLOCK_TYPES)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), "<u2"))
                lengths.append(len(parts[-1]))
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    start, held = start + held, 0
                    doc_ids, lengths, parts = [], [], []
        if lengths:
            yield block()

    in_order = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``folder``.

    ``start`` counts the ids of all documents before it; the checksum covers its
    decoded ids as little-endian 32-bit integers.
    """
    by_rank = np.array([r.token for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], dtype="<u4")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))  # one row for each written partition
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = by_rank[decode_values(row["control"], row["data"], row["n_ids"])]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                view = memoryview(ids.tobytes())
                sums = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [row["doc_ids"], ends - lengths + row["start_in_shard"] + row["shard_start"], lengths, sums]
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks.join(F.broadcast(shards), "shard").mapInArrow(decode, columns)


def id_file_digests(documents: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the documents' ids to a new folder of the shared checkpoint folder and read them back."""
    folder = new_run_dir(documents.sparkSession, "id-files")
    write_id_files(documents, tokenizer_path, end_id, folder)
    return read_id_files(documents.sparkSession, folder)
