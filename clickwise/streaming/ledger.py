"""Counts that a continuous job adds to in every micro-batch, read back from few files however long it runs.

Each micro-batch writes the counts that it adds. When ``FOLD`` batches are
complete, one more table holds their sums, when ``FOLD`` of those are complete,
another one does, and so on. All batches before any given one are then covered
by a few tables, whose places follow from the batch's number alone: 1,000 batches
need 30 at most. Nothing is ever changed or removed, so a batch that runs again
after a failure finds what it found the first time.

Counts lie in one folder per ``part`` (a day or hour), and only the parts asked
for are read. Parts that a job no longer asks for cost no memory and no time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD = 16


def blocks_before(batch_id: int) -> list[tuple[int, int]]:
    """(first batch, number of batches) of the tables that cover the batches 0 to ``batch_id`` - 1."""
    blocks, start = [], 0
    while start < batch_id:
        size = 1
        while start % (size * FOLD) == 0 and start + size * FOLD <= batch_id:
            size *= FOLD
        blocks.append((start, size))
        start += size
    return blocks


class Ledger:
    """Sums of ``count`` per ``keys`` and ``part`` under the folder ``path``; ``keys`` is a schema such as ``url string``."""

    def __init__(self, spark: SparkSession, path: str, keys: str, part: str):
        self._spark, self._path, self._part = spark, path, part
        self._schema = f"{keys}, count long, {part} long"
        self.keys = spark.createDataFrame([], keys).columns

    def _read(self, blocks: Sequence[tuple[int, int]]) -> DataFrame:
        if not blocks:
            return self._spark.createDataFrame([], self._schema)
        folders = [f"{self._path}/batches={size}/first={start}" for start, size in blocks]
        rows = self._spark.read.schema(self._schema).option("basePath", self._path).parquet(*folders)
        return rows.select(*self.keys, "count", self._part)

    def _write(self, counts: DataFrame, start: int, size: int) -> None:
        sums = counts.groupBy(*self.keys, self._part).agg(F.sum("count").cast("long").alias("count"))
        sums.write.mode("overwrite").partitionBy(self._part).parquet(f"{self._path}/batches={size}/first={start}")

    def add(self, batch_id: int, counts: DataFrame, still_needed: Column | None = None) -> None:
        """Add the ``counts`` (keys, part and ``count``) of one batch.

        Sums of several batches leave out parts that are not ``still_needed``.
        """
        self._write(counts, batch_id, 1)
        size = FOLD
        while (batch_id + 1) % size == 0:
            start, step = batch_id + 1 - size, size // FOLD
            rows = self._read([(start + i * step, step) for i in range(FOLD)])
            self._write(rows if still_needed is None else rows.where(still_needed), start, size)
            size *= FOLD

    def before(self, batch_id: int, parts: Column | None = None) -> DataFrame:
        """The counts that all batches before ``batch_id`` added to the ``parts``; a key may have several rows."""
        rows = self._read(blocks_before(batch_id))
        return rows if parts is None else rows.where(parts)

    def of_batch(self, batch_id: int) -> DataFrame:
        """The counts that one batch added."""
        return self._read([(batch_id, 1)])
