"""A reproducible shuffle of documents into shards, by a keyed permutation of their row numbers.

Documents are numbered in the order of doc_id. A Feistel network over the least
even number of bits that holds all numbers permutes them; a result beyond the
last row is permuted again until it lies inside (cycle walking). The new number
gives shard and slot by division, so every place can be computed in both
directions, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.near_dedup import mixed
from clickwise.session import stored

SHARDS = 8
ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, seed: int = 0, backwards: bool = False) -> np.ndarray:
    """Where each of ``numbers`` (from 0 up to ``size``) goes in the permutation that ``seed`` selects, or comes from."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + mixed(np.array([seed % (1 << 64)], np.uint64)))

    def once(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & low
        if backwards:
            for key in keys[::-1]:
                left, right = right ^ (mixed(left ^ key) & low), left
        else:
            for key in keys:
                left, right = right, left ^ (mixed(right ^ key) & low)
        return left << half | right

    found = once(np.asarray(numbers).astype(np.uint64))
    outside = np.flatnonzero(found >= size)
    while len(outside):
        found[outside] = once(found[outside])
        outside = outside[found[outside] >= size]
    return found.astype(np.int64)


def row_at(shard: int, slot: int, n_rows: int, n_shards: int = SHARDS, seed: int = 0) -> int:
    """The number of the row that lies in ``slot`` of ``shard``."""
    return int(permuted(np.array([slot * n_shards + shard]), n_rows, seed, backwards=True)[0])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``row_number``, which counts all rows from 0 in the order of the columns ``order``.

    Rows are sorted in ranges and written. Only the sizes of the written
    partitions are then summed, so no task sees all rows.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = stored(in_order.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "numbered")
    partition, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy(partition.alias("partition")).agg(F.count("*").alias("n"))
    starts = sizes.select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = written.withColumn("partition", partition).join(F.broadcast(starts), "partition")
    return placed.select("row.*", (F.col("start") + within).alias("row_number"))


def _places(row_number: Column, n_rows: int, n_shards: int, seed: int) -> dict[str, Column]:
    @F.pandas_udf("long")
    def moved(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n_rows, seed))

    number = moved(row_number)
    return {"shard": (number % n_shards).cast("int"), "slot": F.call_function("div", number, F.lit(n_shards)).cast("long")}


def shard_places(documents: DataFrame, n_shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 bytes plus one, 1 for null. The law is ``rows``:
    shards hold equally many documents, give or take one, and their slots count
    from 0 without gaps. It says nothing about another number of shards, so
    ``grown_shard`` is null. Rows without doc_id come first; rows that share one
    follow each other in the order of checksum and size, and each gets a place of
    its own. An empty table gives no rows. Only doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = numbered(sizes, "doc_id", "text_crc32", "size")
    places = _places(F.col("row_number"), rows.count(), n_shards, seed)
    return rows.withColumns(places).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(documents: DataFrame, folder: str, n_shards: int = SHARDS, seed: int = 0) -> None:
    """Write whole documents to one folder per shard in ``folder``, in the order of their slots.

    Places are those of ``shard_places`` where doc_id is unique. Columns named
    ``shard`` or ``slot`` give way to the places.
    """
    rows = numbered(documents.drop("shard", "slot", "row_number"), "doc_id")
    placed = rows.withColumns(_places(F.col("row_number"), rows.count(), n_shards, seed)).drop("row_number")
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(folder)
