"""Token counts by section: encode each whole document once, then attribute its tokens.

Counting the tokens of each section on its own gives other totals than the
document has, because a token may span a section's end. So whole texts are
encoded, every token gets its span in the text, and the spans are joined to the
sections' intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.byte_bpe import ByteTokenizer
from clickwise.llm.pieces import vocabulary
from clickwise.llm.tables import slices


def section_token_counts(documents: DataFrame, ranks_path: str, separator: str = "\n") -> DataFrame:
    """(doc_id, section, n_bytes, n_tokens, n_shared) for each section of every whole text.

    A section ends with ``separator``, or with the text; its numbers count from
    0. A token belongs to the section that holds its last byte, so the sections'
    ``n_tokens`` add up to the document's. ``n_shared`` counts those tokens of a
    section that begin in an earlier one. A null or empty text has one empty
    section. Repeated rows are counted each; an empty table gives no rows.
    """
    if not separator:
        raise ValueError("the separator must not be empty")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary(ByteTokenizer, ranks_path)
        for part in slices(batches, "text"):
            texts = part.column("text")
            split = pc.split_pattern(texts, separator)
            per_text = pc.list_value_length(split).to_numpy()
            last = np.cumsum(per_text) - 1
            sizes = pc.binary_length(split.flatten()).to_numpy().astype(np.int64) + len(separator.encode())
            sizes[last] -= len(separator.encode())
            section_ends = np.cumsum(sizes)

            token_ends = np.cumsum(tokenizer.token_bytes(tokenizer.encode(texts)[0]))
            token_starts = np.concatenate([[0], token_ends[:-1]])
            # The interval join: both sides are sorted and cover the same bytes.
            home = np.searchsorted(section_ends, token_ends, side="left")
            shared = home != np.searchsorted(section_ends, token_starts, side="right")
            numbers = np.arange(len(sizes)) - np.repeat(last + 1 - per_text, per_text)
            columns = [
                part.column("doc_id").take(pa.array(np.repeat(np.arange(len(texts)), per_text))),
                pa.array(numbers),
                pa.array(sizes),
                pa.array(np.bincount(home, minlength=len(sizes))),
                pa.array(np.bincount(home[shared], minlength=len(sizes))),
            ]
            yield pa.record_batch(columns, names=["doc_id", "section", "n_bytes", "n_tokens", "n_shared"])

    columns = "doc_id long, section long, n_bytes long, n_tokens long, n_shared long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, columns)
