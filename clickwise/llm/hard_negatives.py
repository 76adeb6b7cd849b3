"""Hard negatives by cover trees: rows of another label that score almost as high as a positive.

One more component brings all candidates to the same length, so that they lie on
a sphere and a score is a matter of the angle to the query. A cover tree holds
them in ever smaller caps. A cap's radius bounds the scores inside it from both
sides, and a search opens the cap with the highest bound first, leaves out caps
that lie outside the wanted range of scores, and checks single rows exactly.

Candidates are dealt to trees by their nearest of a few sampled vectors, so that
a tree covers a small region. Anchors meet the trees in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import stored

#: Rows of a tree, queries of a block, and the most regions that candidates are dealt to.
TREE_ROWS, ASKED_ROWS, REGIONS = 1 << 12, 1 << 10, 64

#: Queries that descend a tree together.
QUERIES_TOGETHER = 1 << 8

#: A node of so few rows has the rows themselves as children.
LEAF_ROWS = 32

#: Covering radius of a node's children, as a part of its own.
SHRINK = 0.7

NODES = "ids binary, labels binary, centres binary, spans binary, first binary, n_children binary, longest double"


@dataclass
class Tree:
    """Nodes of a cover tree; the children of a node follow each other, and a node without children is a single row.

    ``spans`` holds the cosine of the largest angle between a node's centre and its rows.
    """

    ids: np.ndarray
    labels: np.ndarray
    centres: np.ndarray
    spans: np.ndarray
    first: np.ndarray
    n_children: np.ndarray
    longest: float  # squared length of the longest candidate


def grow(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float) -> Tree:
    """A cover tree over at least one row."""
    heights = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    sphere = np.column_stack([vectors, heights]) / (np.sqrt(longest) or 1.0)
    rows, spans, first, n_children = [0], [1.0], [0], [0]
    waiting = [(0, np.arange(len(ids)))]

    def add(row: int, members: np.ndarray | None) -> None:
        if members is not None and len(members) > 1:
            waiting.append((len(rows), members))
        rows.append(row)
        spans.append(1.0)
        first.append(0)
        n_children.append(0)

    for node, members in waiting:  # grows while nodes are added
        cosines = sphere[members] @ sphere[rows[node]]
        spans[node], first[node] = float(cosines.min()), len(rows)
        covered = 1 - (1 - cosines.min()) * SHRINK**2  # chords grow with the root of one minus the cosine
        if len(members) <= LEAF_ROWS or covered >= 1 - 1e-12:
            for row in members.tolist():
                add(row, None)
        else:
            centre = rows[node]
            while len(members):
                near = sphere[members] @ sphere[centre] >= covered
                near |= members == centre
                add(centre, members[near])
                members = members[~near]
                centre = members[0] if len(members) else None
        n_children[node] = len(rows) - first[node]
    order = np.array(rows)
    return Tree(ids[order], labels[order], vectors[order], np.array(spans), np.array(first), np.array(n_children), longest)


@dataclass
class Queries:
    """Vectors with the rows to find for them: of their label or of others, with scores from ``lowest`` to ``highest``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def part(self, start: int) -> Queries:
        return Queries(*(getattr(self, field.name)[start : start + QUERIES_TOGETHER] for field in fields(self)))


def best_first(tree: Tree, queries: Queries, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score): the ``k`` best rows of ``tree`` for each query but itself; equal scores go by the smaller id.

    All queries descend together. A node is opened for those that it may still serve.
    """
    lowest = queries.lowest.copy()
    scales = np.sqrt((queries.vectors**2).sum(axis=1) * tree.longest)[:, None]
    margins = 1e-6 * (scales + 1)  # cover rounding
    query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    heap = [(-np.inf, 0, np.arange(len(lowest)), np.full(len(lowest), np.inf))]
    while heap:
        _, node, served, bounds = heapq.heappop(heap)
        served = served[bounds >= lowest[served]]
        if not len(served):
            continue
        children = slice(tree.first[node], tree.first[node] + tree.n_children[node])
        scores = queries.vectors[served] @ tree.centres[children].T
        single = tree.n_children[children] == 0
        at, child = np.nonzero(single & (scores >= lowest[served, None]) & (scores <= queries.highest[served, None]))
        hit = served[at]
        wanted = (queries.labels[hit] == tree.labels[children][child]) == same_label
        wanted &= queries.ids[hit] != tree.ids[children][child]
        if wanted.any():
            query = np.concatenate([query, hit[wanted]])
            row = np.concatenate([row, tree.ids[children][child[wanted]]])
            score = np.concatenate([score, scores[at[wanted], child[wanted]]])
            order = np.lexsort((row, -score, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            query, row, score = (values[order][place < k] for values in (query, row, score))
            last = place[place < k] == k - 1
            lowest[query[last]] = np.maximum(lowest[query[last]], score[last])
        inner = np.flatnonzero(~single)
        if len(inner):
            scale, margin = scales[served], margins[served]
            cosines = np.clip(scores[:, inner] / np.where(scale, scale, 1), -1, 1)
            spans = np.clip(tree.spans[children][inner], -1, 1)
            across = np.sqrt((1 - cosines**2) * (1 - spans**2))
            above = np.where(cosines >= spans, 1, cosines * spans + across) * scale + margin
            below = np.where(cosines <= -spans, -1, cosines * spans - across) * scale - margin
            useful = (above >= lowest[served, None]) & (below <= queries.highest[served, None])
            for i in np.flatnonzero(useful.any(axis=0)):
                some = useful[:, i]
                heapq.heappush(heap, (-above[some, i].max(), int(inner[i]) + children.start, served[some], above[some, i]))
    return query, row, score


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x).

    Rows without vec_id, label or vector and those with a null or non-finite component are left out. Rows
    that share a vec_id count as one, the least of them. Shorter vectors are filled up with zeros.
    """
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~wrong)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")), "labelled-vectors")
    width = rows.agg(F.max(F.size("row.vector"))).first()[0] or 0
    filled = F.concat("row.vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("row.vector")))
    return rows.select("vec_id", "row.label", filled.alias("vector"))


def _matrix(vectors: pa.Array | pa.ChunkedArray, n_rows: int) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy().reshape(n_rows, -1)


def _trees(rows: DataFrame) -> tuple[DataFrame, int]:
    """One row for each tree, numbered by ``tree`` from 0, and how many there are."""
    n_rows, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    n_regions = min(REGIONS, n_rows // TREE_ROWS + 1)
    sampled = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_regions).collect()
    middles = np.array([r.vector for r in sampled])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = (middles**2).sum(axis=1) - 2 * _matrix(batch.column("vector"), batch.num_rows) @ middles.T
                yield batch.append_column("region", pa.array(distances.argmin(axis=1).astype(np.int32)))

    dealt = stored(rows.mapInArrow(nearest, "vec_id long, label long, vector array<double>, region int"), "regions")
    sizes = {r.region: r.n for r in dealt.groupBy("region").agg(F.count("*").alias("n")).collect()}  # REGIONS rows at most
    trees = [-(-sizes.get(region, 0) // TREE_ROWS) for region in range(max(n_regions, 1))]

    def of_region(values: list[int]) -> Column:
        return F.get(F.array(*(F.lit(int(v)) for v in values)), F.col("region"))

    number = of_region([0, *np.cumsum(trees)[:-1]]) + F.pmod(F.xxhash64("vec_id"), of_region(trees))

    def build(key: tuple, group: pa.Table) -> pa.Table:
        ids, labels = (group.column(name).to_numpy() for name in ("vec_id", "label"))
        tree = grow(ids, labels, _matrix(group.column("vector"), len(ids)), longest)
        arrays = [tree.ids, tree.labels, tree.centres, tree.spans, tree.first, tree.n_children]
        columns = [pa.array([key[0].as_py()], pa.int64()), *(pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays)]
        names = ["tree", "ids", "labels", "centres", "spans", "first", "n_children", "longest"]
        return pa.table([*columns, pa.array([longest])], names=names)

    grown = dealt.withColumn("tree", number.cast("long")).groupBy("tree").applyInArrow(build, f"tree long, {NODES}")
    return stored(grown, "cover-trees"), sum(trees)


def _read_tree(row: dict) -> Tree:
    kinds = {"ids": np.int64, "labels": np.int64, "centres": float, "spans": float, "first": np.int64, "n_children": np.int64}
    arrays = {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}
    return Tree(**arrays | {"centres": arrays["centres"].reshape(len(arrays["ids"]), -1)}, longest=row["longest"])


def _search_trees(asked: DataFrame, trees: DataFrame, n_trees: int, k: int, same_label: bool) -> DataFrame:
    """(number, row, score): the ``k`` best rows of each tree for every row of ``asked``.

    ``asked`` holds number, vec_id, label, vector, lowest and highest.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, stored_tree in enumerate(batch.drop_columns(["asked"]).to_pylist()):
                tree, block = _read_tree(stored_tree), batch.column("asked")[position].values
                numbers, *rest = (block.field(name).to_numpy() for name in ("number", "vec_id", "label", "lowest", "highest"))
                queries = Queries(*rest[:2], _matrix(block.field("vector"), len(block)), *rest[2:])
                for start in range(0, len(block), QUERIES_TOGETHER):
                    query, row, score = best_first(tree, queries.part(start), k, same_label)
                    columns = [numbers[start + query], row, score.astype(np.int64)]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["number", "row", "score"])

    n_blocks = asked.count() // ASKED_ROWS + 1
    block = F.pmod(F.xxhash64("number"), F.lit(n_blocks))
    blocks = asked.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*asked.columns)).alias("asked"))
    every_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n_trees, 1) - 1).cast("long")))
    # Files of trees are far smaller than the trees, so that Spark would take large ones for small enough to broadcast.
    met = blocks.withColumn("tree", every_tree).join(trees.hint("merge"), "tree").drop("tree", "block")
    return met.mapInArrow(visit, "number long, row long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``anchors``.

    Both tables hold (vec_id, label, vector) as ``labelled_vectors`` returns them,
    and a score is the inner product with the anchor, exact below 2**53. An
    anchor's positives are its ``n_positives`` best other rows of its label. For
    each of them, the negatives are the ``n_negatives`` best rows of other labels
    that score no more than it and at least ``least_percent`` of it. Equal scores
    go by the smaller vec_id. Where fewer rows qualify, all of them are returned;
    a positive score below 0 leaves none. Empty tables give no rows.
    """
    trees, n_trees = _trees(rows)
    limitless = {"lowest": F.lit(-np.inf), "highest": F.lit(np.inf)}
    asked = anchors.select(F.col("vec_id").alias("number"), "vec_id", "label", "vector").withColumns(limitless)
    positives = _best(_search_trees(asked, trees, n_trees, n_positives, same_label=True), n_positives)
    positives = positives.select(F.col("number").alias("vec_id"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    lowest = F.ceil(F.col("positive_score") * least_percent / 100)
    pairs = stored(
        positives.join(anchors.select("vec_id", "label", "vector").hint("merge"), "vec_id")
        .withColumns({"lowest": lowest.cast("double"), "highest": F.col("positive_score").cast("double")})
        .withColumn("number", F.monotonically_increasing_id()),
        "positives",
    )
    ranges = pairs.where("lowest <= highest").drop("positive_id", "positive_score")
    negatives = _best(_search_trees(ranges, trees, n_trees, n_negatives, same_label=False), n_negatives)
    return negatives.join(pairs.select("number", "vec_id", "positive_id", "positive_score"), "number").select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("row").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
