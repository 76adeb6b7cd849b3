"""Shuffled shards: the permutation, its inverse, even shards and written files."""

import zlib

import numpy as np
import pytest

from clickwise.llm import shards


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutation_and_its_inverse(size):
    numbers = np.arange(size)
    moved = shards.permuted(numbers, size, seed=5)
    assert sorted(moved) == list(numbers)
    assert (shards.permuted(moved, size, seed=5, backwards=True) == numbers).all()


def test_seeds_give_different_orders():
    orders = [tuple(shards.permuted(np.arange(100), 100, seed)) for seed in (0, 1, -1)]
    assert len(set(orders)) == 3


def test_shuffle_looks_random():
    moved = shards.permuted(np.arange(10_000), 10_000)
    assert abs(np.corrcoef(np.arange(10_000), moved)[0, 1]) < 0.05
    assert np.bincount(moved[:4000] % 8).min() > 420


def test_places_of_odd_documents(documents):
    odd = documents.unionByName(documents.where("doc_id in (3, 7)")).unionByName(documents.selectExpr("null as doc_id", "* except (doc_id)"))
    found = shards.shard_places(odd, 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert len(found) == 2 * len(texts) + 2
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found if r.doc_id is not None)
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shards.shard_places(odd.repartition(5), 4).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert shards.shard_places(documents.limit(0)).count() == 0


def test_every_place_can_be_computed(documents):
    places = {(r.shard, r.slot): r.doc_id for r in shards.shard_places(documents, 3, seed=9).collect()}
    ids = sorted(places.values())
    assert {place: ids[shards.row_at(*place, len(ids), 3, seed=9)] for place in places} == places


def test_written_shards_hold_whole_documents(spark, documents, tmp_path):
    clashing = documents.withColumnRenamed("position", "slot")
    shards.write_shards(clashing, f"{tmp_path}/shards", 3)
    written = spark.read.parquet(f"{tmp_path}/shards")
    places = {(r.doc_id, r.shard, r.slot) for r in shards.shard_places(documents, 3).collect()}
    assert {(r.doc_id, r.shard, r.slot) for r in written.collect()} == places
    assert {(r.doc_id, r.text) for r in written.collect()} == {(r.doc_id, r.text) for r in documents.collect()}
