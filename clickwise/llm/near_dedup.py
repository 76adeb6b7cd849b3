"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification and components.

The signature of a text's distinct word shingles comes from one Poisson process
a shingle: arrivals fall on random slots, each slot keeps its first arrival, and
a process ends once it is later than every slot. Two signatures agree in a slot
with the probability Jaccard similarity of the texts, which for shingles of equal
weight is the Jaccard similarity that is verified.
Texts that agree in a whole band of slots are compared exactly.

Equal texts are one text until the end. In a bucket of many texts, each text is
first compared with the bucket's hubs only: the texts that meet the most others,
which are those closest to what the whole family was copied from. That puts most
of a family in one class. Pairs of such buckets that still lie in different
classes are then compared in blocks, so that a text moves once a block and not
once a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.pieces import forget_vocabulary, totals
from clickwise.llm.tables import slices
from clickwise.operators.components import components
from clickwise.session import stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

#: A pair of similarity 0.8 meets in fewer than MEETINGS bands once in 20,000 times.
BANDS, BAND_SLOTS, MEETINGS = 32, 5, 2

#: Up to this many texts in a bucket, all pairs are compared at once; beyond it, first each text with this many hubs.
SMALL_BUCKET, HUBS = 16, 8

#: A block holds about this many texts, where one counts once more for each ``LONG_TEXT`` bytes.
BLOCK, LONG_TEXT = 1024, 8192

_SPACE = r"[\t-\r]+"


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts`` in order, and how many words each text has."""
    split = pc.split_pattern(pc.replace_substring_regex(texts, _SPACE, " "), " ")
    pieces = split.flatten()
    real = pc.not_equal(pieces, "")
    words = pieces.filter(real).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    counts = totals(real.to_numpy(zero_copy_only=False), pc.list_value_length(split).to_numpy())
    return hashes[words.indices.to_numpy()], counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text is one shingle, an empty one too."""
    per_text = np.maximum(counts - size + 1, 1)
    rows = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(counts) - counts
    at = np.arange(len(rows)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[rows]
    ends = (first + counts)[rows]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(rows), np.uint64)
    for k in range(size):
        hashes = mixed(hashes ^ np.where(at + k < ends, padded[np.minimum(at + k, len(words))], np.uint64(k)))
    return hashes, rows


def signatures(hashes: np.ndarray, rows: np.ndarray, n_rows: int, slots: int, weighted: bool = True) -> np.ndarray:
    """The ProbMinHash signature (``n_rows`` x ``slots``) of each row's elements.

    If ``weighted``, an element that occurs w times in a row has arrivals at rate w, else at rate 1.
    """
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    weights = np.diff(np.append(starts, len(rows))) if weighted else np.ones(len(starts))
    hashes, rows = hashes[starts], rows[starts]

    first = np.full(n_rows * slots, np.inf)
    winner = np.zeros(n_rows * slots, np.uint64)
    times, active, arrival = np.zeros(len(rows)), np.arange(len(rows)), 0
    while len(active):
        arrival += 1
        drawn = mixed(hashes[active] + np.uint64(arrival * 0x632BE59BD9B4E019 % 2**64))
        times[active] -= np.log1p(-(drawn >> np.uint64(11)).astype(float) * 2.0**-53) / weights[active]
        at = rows[active] * slots + (mixed(drawn) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, at, times[active])
        won = first[at] == times[active]
        winner[at[won]] = hashes[active[won]]
        last = first.reshape(n_rows, slots).max(axis=1)
        active = active[times[active] < last[rows[active]]]
    return winner.reshape(n_rows, slots)


def banded(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, bands): a 128-bit key of each text's words, and the keys of its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_vocabulary()
        for part in slices(batches, "text"):
            words, counts = word_hashes(part.column("text"))
            hashes, rows = shingle_hashes(words, counts)
            slots = signatures(hashes, rows, len(counts), BANDS * BAND_SLOTS, weighted=False)
            slots = slots.reshape(len(counts), BANDS, BAND_SLOTS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
            for k in range(BAND_SLOTS):
                bands = mixed(bands ^ slots[:, :, k])
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = [totals(mixed(mixed(words + np.uint64(s)) ^ mixed(place)), counts).view(np.int64) for s in (1, 2)]
            columns = [part.column("doc_id"), *map(pa.array, keys)]
            columns.append(pa.FixedSizeListArray.from_arrays(bands.reshape(-1).view(np.int64), BANDS).cast(pa.list_(pa.int64())))
            yield pa.record_batch(columns, names=["doc_id", "key_a", "key_b", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, key_a long, key_b long, bands array<long>"
    )


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(doc_id, band, size) for every band that several ``texts`` (doc_id, bands) have in common."""
    placed = texts.select("doc_id", F.explode("bands").alias("band"))
    sizes = placed.groupBy(F.struct("band").alias("bucket")).agg(F.count("*").alias("size")).where("size > 1")
    return placed.join(sizes.select(F.col("bucket.band").alias("band"), "size"), "band")


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet in several small ``buckets``, or in large ones of which one of them is a hub."""
    met = buckets.groupBy(F.struct("doc_id").alias("text")).agg(F.sum("size").alias("met"))
    ranked = Window.partitionBy("band").orderBy(F.desc("met"), "doc_id")
    hubs = (
        buckets.where(F.col("size") > SMALL_BUCKET)
        .join(met.select(F.col("text.doc_id").alias("doc_id"), "met"), "doc_id")
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= HUBS)
        .select(F.struct("band").alias("bucket"), F.col("doc_id").alias("hub"))
    )
    small = buckets.where(F.col("size") <= SMALL_BUCKET).select("band", F.col("doc_id").alias("hub"))
    partners = small.unionByName(hubs.select(F.col("bucket.band").alias("band"), "hub"))
    pairs = buckets.join(partners, "band").where(
        (F.col("hub") < F.col("doc_id")) | (F.col("size") > SMALL_BUCKET) & (F.col("hub") != F.col("doc_id"))
    )
    return (
        pairs.select("band", F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .groupBy("a", "b")
        .agg(F.count_distinct("band").alias("meetings"))
        .where(F.col("meetings") >= MEETINGS)
        .select("a", "b")
    )


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts have a Jaccard similarity of at least ``LEAST_SIMILARITY`` over distinct shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sides = []
                for side in ("text_a", "text_b"):
                    hashes, rows = shingle_hashes(*word_hashes(pc.fill_null(part.column(side), "")))
                    ends = np.cumsum(np.bincount(rows, minlength=part.num_rows))
                    sides.append([np.unique(x) for x in np.split(hashes, ends[:-1])])
                shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides, strict=True)])
                union = np.array([len(a) + len(b) for a, b in zip(*sides, strict=True)]) - shared
                yield part.select(["a", "b"]).filter(pa.array(shared >= LEAST_SIMILARITY * union))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Joined by a merge at every size, so that the plan of a small run is that of a large one.
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(needed.hint("merge"), "id", "left_semi")
    texts = stored(texts, "pair-texts")
    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def linked_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the classes of similar texts in one or two groups of a family.

    ``rows`` (doc_id, class_id, bands, text, part) are compared within their
    group, or if there are two, across. Texts whose classes are joined already
    are not compared.
    """
    part, ids = rows["part"].to_numpy(), rows["doc_id"].to_numpy()
    across = part.min() != part.max()
    label = np.unique(rows["class_id"].to_numpy(), return_inverse=True)[1]
    bands = np.stack(rows["bands"].to_numpy())
    hashes, texts = shingle_hashes(*word_hashes(pa.array(rows["text"], pa.string())))
    known, shingles = np.unique(hashes, return_inverse=True)
    texts, shingles = np.divmod(np.unique(texts * len(known) + shingles), len(known))
    sizes = np.bincount(texts, minlength=len(rows))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    held = np.zeros(len(known), bool)
    links = []
    for i in np.flatnonzero(part == part.min()):
        near = (label != label[i]) & (np.minimum(sizes, sizes[i]) >= LEAST_SIMILARITY * np.maximum(sizes, sizes[i]))
        near &= part != part[i] if across else np.arange(len(rows)) > i
        near = np.flatnonzero(near)
        near = near[(bands[near] == bands[i]).sum(axis=1) >= MEETINGS]
        if not len(near):
            continue
        held[shingles[starts[i] : ends[i]]] = True
        for j in near:
            if label[j] != label[i]:
                shared = np.count_nonzero(held[shingles[starts[j] : ends[j]]])
                if shared >= LEAST_SIMILARITY * (sizes[i] + sizes[j] - shared):
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        held[shingles[starts[i] : ends[i]]] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_between_classes(buckets: DataFrame, texts: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts that share a large bucket but lie in different ``classes`` (member, component).

    Texts that large buckets connect are a family. Its largest class is cut into
    groups and so is the rest; each group of the rest meets every group in a
    block of its own, and groups of the largest class don't meet.
    """
    large = buckets.where(F.col("size") > SMALL_BUCKET).select("band", "doc_id")
    first = large.groupBy(F.struct("band").alias("bucket")).agg(F.min("doc_id").alias("b"))
    ties = large.join(first.select(F.col("bucket.band").alias("band"), "b"), "band").select(F.col("doc_id").alias("a"), "b")
    families = components(ties).select(F.col("member").alias("doc_id"), F.col("component").alias("family"))
    classes = classes.select(F.col("member").alias("doc_id"), "component")
    members = families.join(classes, "doc_id", "left").select("doc_id", "family", F.coalesce("component", "doc_id").alias("class_id"))
    split = members.groupBy("family").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
    members = stored(members.join(split.select("family"), "family"), "split-families")

    words = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    members = members.join(texts.select("doc_id", "bands"), "doc_id").join(words, "doc_id").dropDuplicates(["doc_id"])
    members = stored(members, "family-texts")
    weight = F.sum(1 + F.floor(F.octet_length("text") / LONG_TEXT))
    sizes = members.groupBy("family", "class_id").agg(weight.alias("weight"))
    sizes = sizes.groupBy("family").agg(
        F.max(F.struct("weight", "class_id")).alias("main"), F.sum("weight").alias("weight")
    )
    sizes = sizes.select(
        "family",
        F.col("main.class_id").alias("main"),
        F.ceil(F.col("main.weight") / BLOCK).alias("n_main"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK).alias("n_rest"),
    )
    spread = F.xxhash64("doc_id")
    part = F.when(F.col("class_id") == F.col("main"), F.pmod(spread, "n_main")).otherwise(F.col("n_main") + F.pmod(spread, "n_rest"))
    others = F.expr("explode(sequence(if(part < n_main, n_main, 0L), n_main + n_rest - 1))")
    blocks = (
        members.join(sizes, "family")
        .withColumn("part", part)
        .withColumn("other", others)
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .select("family", "low", "high", "doc_id", "class_id", "bands", "text", "part")
    )
    return blocks.groupBy(F.struct("family", "low", "high").alias("block")).applyInPandas(linked_in_block, "a long, b long")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row of ``documents``: the smallest doc_id of its near-duplicates, itself included.

    Words are runs of characters other than ASCII white space; texts with the
    same words are equal. A text of fewer than five words is one shingle. Null
    and empty texts are equal to each other. A row without doc_id stays alone,
    with a null class; rows that repeat a doc_id share a class. An empty table
    gives no rows.
    """
    signed = stored(banded(documents), "signatures")
    known = signed.where("doc_id is not null")
    first = known.groupBy(F.struct("key_a", "key_b").alias("key")).agg(F.min("doc_id").alias("first_id"))
    first = first.select(F.col("key.key_a").alias("key_a"), F.col("key.key_b").alias("key_b"), "first_id")
    copies = stored(known.select("doc_id", "key_a", "key_b").join(first, ["key_a", "key_b"]), "copies")
    distinct = copies.where("doc_id = first_id").select("doc_id").distinct()
    texts = known.join(distinct, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = stored(shared_buckets(texts), "buckets")
    pairs = stored(candidate_pairs(buckets), "pairs")
    classes = components(verified(pairs, documents))
    links = stored(links_between_classes(buckets, texts, classes, documents), "class-links")
    if not links.isEmpty():
        classes = components(links.unionByName(classes.select(F.col("member").alias("a"), F.col("component").alias("b"))))
    classes = classes.select(F.struct("member").alias("text"), "component")
    classed = copies.join(classes.select(F.col("text.member").alias("first_id"), "component"), "first_id", "left")
    alone = signed.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return classed.select("doc_id", F.coalesce("component", "first_id").alias("class_id")).unionByName(alone)
