"""Drop lines that many documents share, keeping each in one document.

All of it is DataFrame work: lines are exploded with their positions and reduced
to a hash, distinct documents are counted for each hash, and the positions to
drop are collected for each document, whose text is then put together again
from the other positions. Texts move once; until then only hashes do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3

_BLANKS = " \t\n\u000b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """``line`` without blanks at its ends and with A-Z in lower case; other letters keep their case."""
    trimmed = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.length(trimmed) == F.octet_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _UPPER.lower()))


def drop_shared_lines(
    documents: DataFrame,
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``carry`` and kept_text, n_lines, n_dropped for every row of ``documents``.

    Lines end at ``\\n``. A key of at least ``least_chars`` characters that at
    least ``least_documents`` documents hold loses all its lines but those of
    the largest doc_id. Null and empty texts are one empty line. Rows that
    repeat a doc_id are one document for the count and lose the same positions;
    rows without doc_id keep all lines and are not counted. Other columns are
    read only if they are carried, whatever their names.
    """
    carried = F.struct(*(F.col(name) for name in carry)).alias("carried")
    texts = documents.select("doc_id", carried, F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    lines = texts.where("doc_id is not null").select("doc_id", F.posexplode("lines").alias("position", "line"))
    keys = (
        lines.select("doc_id", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= least_chars)
        .select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # The struct keeps this grouping apart from the join below, whose two sides are then both
    # shuffled for it, so that Spark may split a hash that very many documents hold.
    shared = (
        keys.groupBy(F.struct("h1", "h2").alias("hash"))
        .agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= least_documents)
        .select(F.col("hash.h1").alias("h1"), F.col("hash.h2").alias("h2"), "keeper")
    )
    dropped = (
        keys.join(shared, ["h1", "h2"])
        .where(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped"))
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(every, "dropped"), lambda position: F.get("lines", position))
    )
    return texts.join(dropped, "doc_id", "left").select(
        "carried.*",
        F.array_join(kept, "\n").alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def line_dedup_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256), the hash covering the kept text as UTF-8."""
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
