"""Ranked lexical search over documents grouped by length.

A term's weight in a document depends on its count there and on the document's
length normaliser. Documents with equal normalisers form a stratum, in which a
count has one impact for all documents, computed once. The largest impacts of a
stratum bound the score that any of its documents can reach. Strata are visited
in the order of their bounds, and only for the queries whose k-th best score so
far doesn't exceed the bound.

One pass over the texts keeps, for every document, its length and its counts of
the terms that some query holds. Those rows are then sorted by normaliser, and
each task searches its strata for all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.pieces import totals
from clickwise.llm.tables import slices
from clickwise.session import stored

#: Bytes of query text searched for in one pass over the documents. Their terms are sent to every task.
QUERY_BYTES = 32 << 20

#: Queries scored together, and the documents of a stratum scored together.
QUERIES_TOGETHER, DOCUMENTS_TOGETHER = 256, 512

#: ASCII letters and digits and all bytes of other characters make up terms; A-Z become lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts``, with empty strings between some, and how many of these strings each text has."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]].tobytes().translate(_TERM_BYTES)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(data)])
    split = pc.split_pattern(plain, " ")
    return split.flatten(), pc.list_value_length(split).to_numpy()


def term_counts(documents: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, n_terms, terms, counts): the length of every text in terms, and which of ``terms`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, lengths = split_terms(part.column("text"))
            n_terms = totals(pc.not_equal(found, "").to_numpy(zero_copy_only=False), lengths)
            numbers = pc.fill_null(pc.index_in(found, terms), -1).to_numpy()
            rows = np.repeat(np.arange(len(lengths)), lengths)[numbers >= 0]
            held, counts = np.unique(rows * len(terms) + numbers[numbers >= 0], return_counts=True)
            rows, numbers = np.divmod(held, max(len(terms), 1))
            starts = pa.array(np.searchsorted(rows, np.arange(len(lengths) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (numbers, counts)]
            columns = [part.column("doc_id"), pa.array(n_terms.astype(np.int64)), *lists]
            yield pa.record_batch(columns, names=["doc_id", "n_terms", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _document_counts(counted: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array(seen), pa.array(held[seen])], names=["term", "n"])

    sums = counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(n_terms, np.int64)
    for row in sums.collect():  # at most one row for each term of the queries
        found[row.term] = row.n
    return found


class QueryBlock:
    """Some queries with the weights of their terms, and the best documents found for them so far."""

    def __init__(self, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, k: int):
        self.terms = np.unique(np.concatenate([terms for _, terms in queries]))
        self.weights = np.zeros((len(self.terms), len(queries)))
        for column, (_, terms) in enumerate(queries):
            self.weights[np.searchsorted(self.terms, terms), column] = weights[terms]
        self.numbers = np.array([number for number, _ in queries])
        self.k = k
        self.best = np.zeros((len(queries), k))  # the k highest scores, the lowest first
        self.found = [np.zeros((3, 0), np.int64)]  # query, document, score
        self.n_found = 0

    def add(self, columns: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Note the ``scores`` of documents (rows) for the queries ``columns``."""
        best = np.concatenate([self.best[columns], scores.T], axis=1)
        self.best[columns] = np.sort(np.partition(best, -self.k, axis=1)[:, -self.k :], axis=1)
        rows, hits = np.nonzero((scores > 0) & (scores >= self.best[columns, 0]))
        self.found.append(np.stack([columns[hits], doc_ids[rows], scores[rows, hits].astype(np.int64)]))
        self.n_found += len(rows)
        if self.n_found > 1 << 18:
            self.shorten()

    def shorten(self) -> np.ndarray:
        """Forget all but the ``k`` best documents of each query; equal scores go by the smaller doc_id."""
        query, doc_id, score = found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((doc_id, -score, query))]
        starts = np.searchsorted(found[0], found[0])
        found = found[:, np.arange(found.shape[1]) - starts < self.k]
        self.found, self.n_found = [found], found.shape[1]
        return found


class Stratum:
    """Documents with one length normaliser: their ids, and the impacts of the terms that they hold."""

    def __init__(self, norm: int, doc_ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.doc_ids = doc_ids
        distinct, which = np.unique(counts, return_inverse=True)
        self.impacts = (10**9 * distinct // (1000 * distinct + 8 * norm))[which]
        self.rows = np.repeat(np.arange(len(doc_ids)), lengths)
        self.terms, self.columns = np.unique(terms, return_inverse=True)
        self.largest = np.zeros(len(self.terms))
        np.maximum.at(self.largest, self.columns, self.impacts)

    def bounds(self, block: QueryBlock) -> np.ndarray:
        """The score that no document here exceeds, for each query."""
        _, here, there = np.intersect1d(self.terms, block.terms, assume_unique=True, return_indices=True)
        return self.largest[here] @ block.weights[there]

    def search(self, block: QueryBlock, columns: np.ndarray) -> None:
        """Score all documents for the queries ``columns`` of ``block``; sums of whole numbers below 2**53 are exact."""
        _, here, there = np.intersect1d(self.terms, block.terms, assume_unique=True, return_indices=True)
        impacts = np.zeros((len(self.doc_ids), len(self.terms)))
        impacts[self.rows, self.columns] = self.impacts
        block.add(columns, self.doc_ids, impacts[:, here] @ block.weights[np.ix_(there, columns)])


def _strata(batch: pa.RecordBatch) -> list[Stratum]:
    """The documents of ``batch``, which are sorted by ``norm``, in groups of equal normalisers."""
    norms, doc_ids = (batch.column(name).to_numpy() for name in ("norm", "doc_id"))
    lengths = pc.list_value_length(batch.column("terms")).to_numpy()
    terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    cuts = [0, *(np.flatnonzero(np.diff(norms)) + 1).tolist(), len(norms)]
    return [
        Stratum(int(norms[a]), doc_ids[a:b], lengths[a:b], terms[ends[a] : ends[b]], counts[ends[a] : ends[b]])
        for first, last in zip(cuts, cuts[1:])
        for a in range(first, last, DOCUMENTS_TOGETHER)
        for b in [min(last, a + DOCUMENTS_TOGETHER)]
    ]


def _search_group(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``ranked_documents`` for a few queries, whose terms fit into memory."""
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toArrow().combine_chunks()
    item_ids = asked.column("item_id").to_pylist()
    found, lengths = split_terms(pa.concat_arrays(asked.column("text").chunks or [pa.array([], pa.string())]))
    coded = found.dictionary_encode()
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    terms = coded.dictionary.filter(pa.array(real)).cast(pa.large_string())
    numbers = np.where(real, np.cumsum(real) - 1, -1)[coded.indices.to_numpy()]
    held = [np.unique(part[part >= 0]) for part in np.split(numbers, np.cumsum(lengths)[:-1])] if item_ids else []
    queries = [(number, part) for number, part in enumerate(held) if len(part)]

    counted = stored(term_counts(documents, terms), "term-counts")
    n_documents, n_all = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = _document_counts(counted, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [QueryBlock(queries[i : i + QUERIES_TOGETHER], weights, k) for i in range(0, len(queries), QUERIES_TOGETHER)]
        for batch in batches:
            strata = _strata(batch) if batch.num_rows else []
            for block in blocks:
                bounds = [stratum.bounds(block) for stratum in strata]
                for number in sorted(range(len(strata)), key=lambda i: -bounds[i].sum()):
                    open_queries = np.flatnonzero((bounds[number] > 0) & (bounds[number] >= block.best[:, 0]))
                    if len(open_queries):
                        strata[number].search(block, open_queries)
        for block in blocks:
            query, doc_id, score = block.shorten()
            columns = [pa.array(block.numbers[query].astype(np.int64)), pa.array(doc_id), pa.array(score)]
            yield pa.record_batch(columns, names=["item", "doc_id", "score"])

    norm = F.call_function("div", F.col("n_terms") * (90 * n_documents), F.lit(max(n_all, 1))) + 10
    sorted_rows = (
        counted.where("doc_id is not null and size(terms) > 0")
        .select(norm.alias("norm"), "doc_id", "terms", "counts")
        .repartitionByRange("norm", "doc_id")
        .sortWithinPartitions("norm")
    )
    best = sorted_rows.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame(list(enumerate(item_ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for the text of each item.

    Terms are runs of characters other than ASCII signs and blanks, A-Z in lower
    case. A term that ``df`` of ``N`` documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its impact grows with its count
    in a document and falls with the document's length. Only scores above 0 are
    ranked, and equal ones go by the smaller doc_id.

    Null and empty texts have no terms: as documents they count nowhere, as items
    they find nothing. Items that share an item_id are one item with all their
    terms. Rows that repeat a doc_id are ranked each; documents without doc_id
    count in the statistics but aren't ranked. The documents are read once for
    every 32 MB of item texts. Other columns are not read.
    """
    together = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    asked = stored(together, "queries")
    n_bytes = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_groups = n_bytes // QUERY_BYTES + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(n_groups))
    return reduce(DataFrame.unionByName, [_search_group(documents, asked.where(group == i), k) for i in range(n_groups)])
