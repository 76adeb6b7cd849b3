"""Language-model scores by stupid backoff, from counts of all runs of one, two and three words in the corpus.

The score of a word after two others is the count of the three words over that
of the first two. Where they stand together nowhere else, the last two words
are looked up, and then the word alone, at a discount each time. A document's
own words are no evidence for it, so its own counts are subtracted.

Nearly every run of three words in a corpus is distinct, so a row for each would
be many times the text. Documents are therefore packed into parts. A part sends
its distinct runs, as sorted hashes, to the range of hashes that each falls in.
There they are counted, and the counts go back to the part in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.near_dedup import mixed, word_hashes
from clickwise.llm.tables import slices, stored_without_shuffles
from clickwise.session import stored

ORDER = 3
BACKOFF = 0.4

#: Bytes of text in a part, and runs of words in a range of hashes.
PART_BYTES, RANGE_RUNS = 8 << 20, 1 << 22

#: Hashes have this many bits more than the number of words in the corpus, so one lookup in 2**30 finds a wrong run.
SPARE_BITS = 30


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, with the first bytes of all numbers before the second ones and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of type ``kind`` that ``packed`` has compressed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def document_parts(documents: DataFrame) -> DataFrame:
    """(doc_ids, n_words, lengths, words, codes): documents packed together, their words as codes into a list of hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PART_BYTES):
            hashes, lengths = word_hashes(part.column("text"))
            codes, words = pd.factorize(hashes)
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
            numbers = [lengths.astype(np.int64), words.astype(np.uint64), codes.astype(np.uint32)]
            yield pa.record_batch(
                [ids, pa.array([len(codes)], pa.int64()), *(pa.array([packed(x)], pa.binary()) for x in numbers)],
                names=["doc_ids", "n_words", "lengths", "words", "codes"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_ids array<long>, n_words long, lengths binary, words binary, codes binary"
    )


def word_runs(part: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs that end at each word of a part, a row for each length; each word's document and place there."""
    lengths = unpacked(part["lengths"], np.int64)
    words = unpacked(part["words"], np.uint64)[unpacked(part["codes"], np.uint32)]
    document = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    runs = [mixed(words)]
    while len(runs) < ORDER:
        runs.append(mixed(np.roll(runs[-1], 1) * np.uint64(2 * len(runs) + 1) + words))
    return np.stack(runs) >> np.uint64(64 - bits), document, place


def existing(place: np.ndarray) -> np.ndarray:
    """Which runs lie within their document, a row for each length."""
    return place >= np.arange(ORDER)[:, None]


def scores(part: dict, elsewhere: np.ndarray, total: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and log score of each document of a part; ``elsewhere`` has the counts of its distinct runs in other parts."""
    runs, document, place = word_runs(part, bits)
    real = existing(place)
    hashes, owner = runs[real], np.broadcast_to(document, runs.shape)[real]
    order = np.argsort(hashes, kind="stable")  # keeps the runs of one document together
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
    new_owner = new | np.concatenate([[True], owner[1:] != owner[:-1]])[: len(hashes)]
    here, own = (np.diff(np.append(np.flatnonzero(x), len(hashes))) for x in (new, new_owner))
    others = np.empty(len(hashes), np.int64)
    others[order] = np.repeat(elsewhere + here, here) - np.repeat(own, own)
    counts = np.zeros(runs.shape, np.int64)
    counts[real] = others

    lengths = np.bincount(document, minlength=len(part["doc_ids"]))
    # A word that no other document has counts as one.
    score = np.maximum(counts[0], 1) / np.maximum(total - lengths, 1)[document]
    for k in range(1, ORDER):
        before = np.maximum(np.roll(counts[k - 1], 1), 1)
        score = np.where(counts[k] > 0, counts[k] / before, np.where(real[k], BACKOFF, 1) * score)
    return lengths, np.bincount(document, np.log(score), len(lengths)).astype(float)


def backoff_scores(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score) for every row of ``documents``: the sum of the natural logs of its words' scores.

    Divide by ``n_words`` to compare documents. Null and empty texts have no
    words and score 0. Each row is a document of its own, also if it repeats
    another or has no doc_id. An empty table gives no rows.
    """
    parts = stored(document_parts(documents).withColumn("part", F.monotonically_increasing_id()), "document-parts")
    total = parts.agg(F.sum("n_words")).first()[0] or 0
    bits = min(64, total.bit_length() + SPARE_BITS)
    n_ranges = -(-ORDER * total // RANGE_RUNS)
    limits = np.array([(k << bits) // n_ranges for k in range(1, n_ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                runs, _, place = word_runs(part, bits)
                hashes, counts = np.unique(runs[existing(place)], return_counts=True)
                ends = [0, *np.searchsorted(hashes, limits), len(hashes)]
                for k, (a, b) in enumerate(zip(ends, ends[1:])):
                    if a < b:
                        gaps = np.diff(hashes[a:b], prepend=np.uint64(0))
                        columns = [[k], [part["part"]], [packed(gaps)], [packed(counts[a:b])]]
                        yield pa.record_batch([*map(pa.array, columns)], names=["range", "part", "gaps", "counts"])

    def count(rows: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in rows.column("gaps").to_pylist()]
        counts = np.concatenate([unpacked(x, np.int64) for x in rows.column("counts").to_pylist()])
        ends = np.cumsum([*map(len, hashes)])[:-1]
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        everywhere = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.append(starts, len(hashes))))
        elsewhere = np.empty_like(counts)
        elsewhere[order] = everywhere
        elsewhere -= counts
        replies = [packed(x) for x in np.split(elsewhere, ends)]
        return pa.table({"part": rows.column("part"), "range": rows.column("range"), "elsewhere": pa.array(replies, pa.binary())})

    def score(part: pa.Table, replies: pa.Table) -> pa.Table:
        row = part.to_pylist()[0]
        found = [unpacked(x, np.int64) for x in replies.sort_by("range").column("elsewhere").to_pylist()]
        lengths, sums = scores(row, np.concatenate([np.zeros(0, np.int64), *found]), total, bits)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": lengths, "log_score": sums})

    sent = parts.select("part", "lengths", "words", "codes").mapInArrow(send, "range long, part long, gaps binary, counts binary")
    counted = sent.groupBy("range").applyInArrow(count, "part long, range long, elsewhere binary")
    counted = stored_without_shuffles(counted, "run-counts")  # the runs take more disk than all else
    return parts.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(score, "doc_id long, n_words long, log_score double")
