"""Exact top-k inner products with a pivot table.

A vector's distances to many pivots, computed once, fix its place in the space
that the pivots span and its distance from that space. Two vectors' places give
their inner product there, and the distances bound the rest, so every
candidate's score is bounded from above. Candidates are scored in the order of
their bounds until no bound reaches the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import stored

PIVOTS = 48
CANDIDATE_BLOCK, QUERY_BLOCK = 1 << 13, 1 << 10

#: Candidates scored at first for each query; the number doubles until the bounds stop the search.
FIRST_SCORED = 256


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors with a null or non-finite component are left out."""
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~wrong).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"),
    )


def _blocks(vectors: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """One row for each block of vectors: its number, the ids, and the components row by row."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        ids, matrix = _matrix(rows.column("vec_id"), rows.column("vector"))
        width = pa.array([matrix.shape[1]], pa.int32())
        return pa.table({name: pa.array([key[0].as_py()], pa.int64()), "ids": [ids.tobytes()], "components": [matrix.tobytes()], "width": width})

    numbered = vectors.withColumn(name, F.monotonically_increasing_id() % n_blocks)
    return numbered.groupBy(name).applyInArrow(pack, f"{name} long, ids binary, components binary, width int")


def _matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    rows = [np.asarray(v.values) for chunk in vectors.chunks for v in chunk]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(matrix, rows, strict=True):
        row[: len(values)] = values
    return ids.to_numpy().astype(np.int64), matrix


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _placed(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's place in the space of the orthogonal ``axes``, and its distance from that space."""
    places, squares = vectors @ axes, (vectors**2).sum(axis=1)
    # A little too far, which covers rounding.
    return places, np.sqrt(np.maximum(squares - (places**2).sum(axis=1), 0) + 1e-9 * squares)


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the ``k`` best candidates of a block, and of all that tie with the last."""
    axes = np.linalg.qr(pivots.T)[0]
    (places, rest), (query_places, query_rest) = (_placed(vectors, axes) for vectors in (block, queries))
    for query, query_id, place, far in zip(queries, query_ids, query_places, query_rest, strict=True):
        bounds = places @ place + rest * far
        bounds[ids == query_id] = -np.inf
        n = FIRST_SCORED
        while True:
            n = min(n, len(ids))
            chosen = np.argpartition(-bounds, n - 1)[:n] if n < len(ids) else np.arange(n)
            chosen = chosen[ids[chosen] != query_id]
            scores = block[chosen] @ query
            enough = len(scores) >= k
            least = np.partition(scores, -k)[-k] if enough else -np.inf
            if n == len(ids) or enough and bounds[chosen].min() < least:
                break
            n *= 4
        yield query_id, ids[chosen[scores >= least]], scores[scores >= least]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with other rows' vectors.

    Both tables hold (vec_id, vector) with whole-number components. Ties go to
    the smaller vec_id; rows with the query's own id are no candidates. A query
    with fewer candidates gets all of them. Vectors of different lengths count
    as filled up with zeros. Repeated candidates are ranked each; a repeated query
    is asked once, with the smallest of its vectors.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_vectors = vectors.count()
    n_queries = queries.count()
    n_blocks = max(1, -(-n_vectors // CANDIDATE_BLOCK))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    width = max((len(row.vector) for row in chosen), default=0)
    pivots = np.array([[*row.vector, *[0.0] * (width - len(row.vector))] for row in chosen]).reshape(len(chosen), width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wide = max(row["width"], row["query_width"], pivots.shape[1])
                sides = [
                    _widened(np.frombuffer(row[data]).reshape(-1, row[size]), wide)
                    for data, size in (("components", "width"), ("query_components", "query_width"))
                ]
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                for query_id, found, scores in best_in_block(
                    sides[1], query_ids, sides[0], ids, _widened(pivots, wide), k
                ):
                    best = np.lexsort((found, -scores))[:k]
                    columns = [np.full(len(best), query_id), found[best], scores[best].astype(np.int64)]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    candidates = stored(_blocks(vectors, n_blocks, "block"), "candidates")
    asked = _blocks(queries, max(1, -(-n_queries // QUERY_BLOCK)), "query_block").select(
        F.col("ids").alias("query_ids"),
        F.col("components").alias("query_components"),
        F.col("width").alias("query_width"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
    )
    met = asked.repartition(F.col("block"), F.xxhash64("query_ids")).join(candidates, "block")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
