"""Pack tokenised documents into training sequences of fixed length.

Each task streams its documents through a fixed number of open windows. A piece
goes into the window that it fills best. When none has room, the fullest window
is topped up with the head of the piece and emitted, and the rest of the piece
tries again. So emitted sequences have no padding and few documents are cut.
What is left open at the end of a task is merged into full sequences; less than
one sequence a task remains, and these remainders are merged in small groups.
The last remainder of a group is cut at powers of two, lengths that need no
padding.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.id_files import tokenized
from clickwise.session import stored

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64

#: Tasks whose remainders are merged together: at most this many times one sequence.
REMAINDERS_MERGED = 16

PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Piece:
    """Ids ``start`` to ``start + len(ids)`` of a document of ``doc_tokens`` ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` ids and the rest."""
        rest = Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:])
        return Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]), rest


@dataclass
class Packer:
    """Best-fit packing with at most ``most_open`` partly filled windows in memory."""

    size: int = SEQUENCE_TOKENS
    most_open: int = OPEN_WINDOWS
    _free: list[tuple[int, int]] = field(default_factory=list)  # (free ids, window), sorted
    _windows: dict[int, list[Piece]] = field(default_factory=dict)
    _next: int = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place ``piece`` and yield the sequences that it fills."""
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        while len(piece.ids):
            at = bisect_left(self._free, (len(piece.ids), -1))
            if at < len(self._free):
                yield from self._put(at, piece)
                return
            if len(self._free) < self.most_open:
                self._windows[self._next] = []
                insort(self._free, (self.size, self._next))
                self._next += 1
            else:
                head, piece = piece.cut(self._free[0][0])
                yield from self._put(0, head)

    def _put(self, at: int, piece: Piece) -> Iterator[list[Piece]]:
        free, window = self._free.pop(at)
        self._windows[window].append(piece)
        if free > len(piece.ids):
            insort(self._free, (free - len(piece.ids), window))
        else:
            yield self._windows.pop(window)

    def merged(self) -> tuple[list[list[Piece]], list[Piece]]:
        """The open windows merged into full sequences, and the pieces left, shorter than one sequence."""
        return filled([p for _, w in self._free for p in self._windows[w]], self.size)


def filled(pieces: list[Piece], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """``pieces`` one after another in sequences of exactly ``size`` ids, and what is left over."""
    full: list[list[Piece]] = []
    open_pieces: list[Piece] = []
    room = size
    for piece in pieces:
        while len(piece.ids) >= room:
            head, piece = piece.cut(room)
            full.append([*open_pieces, head])
            open_pieces, room = [], size
        if len(piece.ids):
            open_pieces.append(piece)
            room -= len(piece.ids)
    return full, open_pieces


def _rows(sequences: list[list[Piece]], first_id: int) -> list[tuple]:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for p in pieces:
            crc = zlib.crc32(p.ids.astype("<u4").tobytes())
            rows.append((p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, sequence_id, offset))
            offset += len(p.ids)
    return rows


def pack(tokens: DataFrame, size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row for each piece of a document of ``tokens`` (doc_id, ids as 16-bit integers), with its place.

    Every id lies in exactly one piece. ``offset`` is the piece's place in its
    sequence, without gaps. A document without ids gives no row, repeated
    documents are packed as often as they occur, and an empty table gives none.
    A sequence is ``size`` ids long or has a power of two of them.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the sequence length must be a power of two")
    names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]

    def table(rows: list[tuple], left: list[Piece]) -> pa.RecordBatch:
        task = TaskContext.get().partitionId()
        rest = [(p.doc_id, p.start, len(p.ids), None, p.doc_tokens, task, i) for i, p in enumerate(left)]
        columns = zip(*rows, *rest, strict=True) if rows or rest else [()] * len(names)
        ids = [None] * len(rows) + [p.ids.tobytes() for p in left]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        return pa.record_batch([*arrays, pa.array(ids, pa.binary())], names=[*names, "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = Packer(size, open_windows), TaskContext.get().partitionId() << 32
        for batch in batches:
            full = []
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids = np.frombuffer(packed.as_buffer(), "<u2") if packed.is_valid else np.zeros(0, "<u2")
                full.extend(packer.add(Piece(doc_id, 0, len(ids), ids)))
            yield table(_rows(full, next_id), [])
            next_id += len(full)
        full, left = packer.merged()
        yield table(_rows(full, next_id), left)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        pieces = [
            Piece(None if pd.isna(r.doc_id) else int(r.doc_id), int(r.start), int(r.doc_tokens), np.frombuffer(r.ids, "<u2"))
            for r in rows.itertuples()
        ]
        full, left = filled(pieces, size)
        length = size
        while left:  # the binary digits of the remainder, the largest first
            length //= 2
            if sum(len(p.ids) for p in left) >= length:
                one, left = filled(left, length)
                full += one
        merged = pd.DataFrame(_rows(full, (1 << 62) + (int(key[0]) << 32)), columns=names)
        return merged.astype({"doc_id": "Int64"})

    placed = stored(tokens.select("doc_id", "ids").mapInArrow(place, f"{PIECE_COLUMNS}, ids binary"), "packed")
    left = placed.where("ids is not null").withColumn("merged_by", F.floor(F.col("sequence_id") / REMAINDERS_MERGED))
    return placed.where("ids is null").drop("ids").unionByName(
        left.groupBy("merged_by").applyInPandas(merge, PIECE_COLUMNS)
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Tokenise whole texts (null: empty), close each document with ``end_id`` and pack them all."""
    return pack(tokenized(documents, tokenizer_path, end_id))
