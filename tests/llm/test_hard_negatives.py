"""Hard negatives against a plain comparison of every anchor with every row."""

import math

import numpy as np
import pytest

from clickwise.llm import hard_negatives
from clickwise.llm.hard_negatives import Queries, best_first, grow, labelled_vectors


def plain_negatives(ids, labels, matrix, anchors, n=5, percent=80):
    found = set()
    for anchor in anchors:
        scores = matrix @ matrix[ids.index(anchor)]
        order = np.lexsort((ids, -scores)).tolist()
        label = labels[ids.index(anchor)]
        for positive in [i for i in order if labels[i] == label and ids[i] != anchor][:n]:
            high = scores[positive]
            near = [i for i in order if labels[i] != label and percent * high <= 100 * scores[i] <= 100 * high][:n]
            found |= {(anchor, ids[positive], rank, ids[i], int(high), int(scores[i])) for rank, i in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors in clusters of very different lengths, with copies and a zero vector."""
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(12, 6)) * rng.uniform(0.2, 3, size=(12, 1))
    vectors = middles[rng.integers(12, size=900)] + rng.normal(size=(900, 6)) * 0.1
    vectors[100:140] = vectors[7]
    vectors[141] = 0
    return vectors.astype(np.float32)


def test_search_of_a_tree_equals_all_scores(clustered):
    vectors = np.floor(256 * clustered.astype(float))
    ids, labels = np.arange(900)[::-1].copy(), np.arange(900) % 3
    tree = grow(ids, labels, vectors, float((vectors**2).sum(axis=1).max()))
    assert sorted(tree.ids[tree.n_children == 0]) == list(range(900))
    chosen = np.array([0, 7, 100, 141, 500])
    scores = vectors[chosen] @ vectors.T
    middle, everything = np.median(scores, axis=1), np.full(5, np.inf)
    for low, high in ((-everything, everything), (middle, scores.max(axis=1) - 1), (scores.min(axis=1), middle)):
        for same in (True, False):
            found = best_first(tree, Queries(ids[chosen], labels[chosen], vectors[chosen], low, high), 9, same)
            for i, query in enumerate(chosen):
                wanted = ((labels == labels[query]) == same) & (np.arange(900) != query)
                inside = np.flatnonzero((scores[i] >= low[i]) & (scores[i] <= high[i]) & wanted)
                best = inside[np.lexsort((ids[inside], -scores[i][inside]))][:9]
                assert found[1][found[0] == i].tolist() == ids[best].tolist()
                assert found[2][found[0] == i].tolist() == scores[i][best].tolist()


def test_caps_leave_out_far_regions(clustered):
    vectors = np.floor(256 * clustered.astype(float))
    tree = grow(np.arange(900), np.zeros(900, int), vectors, float((vectors**2).sum(axis=1).max()))
    far = tree.n_children > 0
    far[0] = False
    longest = int((vectors**2).sum(axis=1).argmax())
    query = vectors[[longest]]
    cosines = tree.centres @ query[0] / np.sqrt((query**2).sum() * tree.longest)
    far &= np.arccos(np.clip(cosines, -1, 1)) - np.arccos(np.clip(tree.spans, -1, 1)) > 1
    assert far.sum() > 5
    for node in np.flatnonzero(far):  # what lies there would be wrong now, but is never looked at
        tree.centres[tree.first[node] : tree.first[node] + tree.n_children[node]] = query * 9
    found = best_first(tree, Queries(np.array([longest]), np.array([0]), query, np.full(1, -np.inf), np.full(1, np.inf)), 5, True)
    scores = vectors @ query[0]
    assert found[1].tolist() == [i for i in np.lexsort((np.arange(900), -scores)) if i != longest][:5]


@pytest.mark.parametrize("tree_rows, asked_rows", [(1 << 12, 1 << 9), (64, 8)])
def test_equals_plain_comparison(spark, clustered, monkeypatch, tree_rows, asked_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ASKED_ROWS", asked_rows)
    labels = [i % 4 for i in range(900)]
    rows = [(i, [float(x) for x in v], labels[i], "clashing") for i, v in enumerate(clustered)]
    odd = [(1000, None, 1, ""), (1001, [None] * 6, 1, ""), (1002, [math.nan] * 6, 1, ""), (1003, [math.inf] * 6, 1, "")]
    odd += [(1004, rows[0][1], None, ""), (None, rows[0][1], 1, ""), *rows[:30]]
    vectors = labelled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, tree string"))
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()
    want = plain_negatives(list(range(900)), labels, np.floor(256 * clustered.astype(float)), range(0, 900, 20))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    one = [(0, [1.0, 2.0], 1)]
    few = [*one, (1, [1.0], 1), (2, [0.9, 0.05], 2), (3, [], 2)]
    for rows, n in (([], 0), (one, 0), (few, 1)):
        vectors = labelled_vectors(spark.createDataFrame(rows, schema))
        assert hard_negatives.hard_negatives(vectors, vectors.where("vec_id = 0")).count() == n


def test_trees_are_not_broadcast(spark):
    # Equal made-up vectors take next to nothing on disk, but their full size in memory.
    vectors = spark.range(3000).selectExpr("id as vec_id", "id % 2 as label", "array_repeat(1.0D, 64) as vector")
    trees, n_trees = hard_negatives._trees(vectors)
    asked = vectors.where("vec_id < 9").selectExpr("vec_id as number", "*", "-1e9D as lowest", "1e9D as highest")
    found = hard_negatives._search_trees(asked, trees, n_trees, 2, same_label=True)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.number, r.row) for r in found.where("number < 2").collect()) == [(0, 2), (0, 4), (1, 3), (1, 5)]
