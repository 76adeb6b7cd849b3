"""One function per corpus job over a folder of Parquet tables, with production parameters.

Tokeniser files are read from the folder that the environment variable
TOKENIZER_DIR names, here on the driver and under the same path on executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import (
    backoff_scores,
    byte_bpe,
    fertility,
    id_files,
    line_dedup,
    near_dedup,
    packing,
    ranked_search,
    section_tokens,
    shards,
    top_scores,
    wrappers,
)
from clickwise.session import prepare


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a public tokeniser's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that they share with others: line counts and a hash of the text kept."""
    return line_dedup.line_dedup_digests(_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page, by wrappers inferred for each host."""
    return wrappers.page_texts(_table(spark, base, "pages"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = top_scores.quantised(_table(spark, base, "embeddings"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20)


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document, as parts of the whole document's tokens."""
    return section_tokens.section_token_counts(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Token-id files of all documents, read back: each document's place, length and checksum."""
    return id_files.id_file_digests(_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def backoff_document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stupid-backoff scores of all documents under counts of the whole corpus."""
    return backoff_scores.backoff_scores(_table(spark, base, "documents"))


def byte_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE encoding of all documents, and the round trip back to bytes."""
    return byte_bpe.encoding_digests(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics, tokeniser fertility and a verdict for every document."""
    return fertility.judge(_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_dedup.duplicate_classes(_table(spark, base, "documents"))


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 8 shards."""
    return shards.shard_places(_table(spark, base, "documents"))


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 10 documents that match the text of each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
