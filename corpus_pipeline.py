"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder of tables) and returns what the next one
works on. ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so that a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import fertility, line_dedup, near_dedup, packing
from clickwise.llm.jobs import tokenizer_file
from clickwise.session import prepare, stored


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the word rules and the tokeniser's bands, each by its own text."""
    return fertility.kept_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that they share with others."""
    kept = line_dedup.drop_shared_lines(docs, carry=docs.columns)
    text = F.col("kept_text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return kept.withColumns(changed).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id.

    Documents without doc_id belong to no class and stay. Of rows that repeat a doc_id, all or none do.
    """
    classes = near_dedup.duplicate_classes(docs)
    later = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens packed into sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``base``."""
    docs = prepare(spark).read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
