"""Quality rules: word statistics, and how well a public vocabulary fits each text.

A subword vocabulary trained on ordinary text spends few tokens on such text.
Gibberish, markup and binary junk show as few characters a token, many byte
tokens (characters that the vocabulary lacks), or token entropy that is far too
low (the same tokens again and again). What is usual differs between languages
and scripts, so each has a band of its own. The bands are fixed: a text's verdict
does not depend on the other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickwise.llm.pieces import PieceCache, totals, vocabulary
from clickwise.llm.tables import slices

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: The fewest letters and digits a token, by language. Ordinary prose has about 4.0 (en), 2.8 (de), 2.7 (es) and
#: 2.6 (fr); prose full of rare and made-up words has 2.2, 2.2, 1.9 and 1.9. The bands begin some 15% below that.
LEAST_LETTERS = {"en": 1.85, "de": 1.85, "es": 1.6, "fr": 1.6}

#: The same for other languages, by the script of most letters: Latin, or any other (of which some give a token a character).
LEAST_LETTERS_LATIN, LEAST_LETTERS_OTHER = 1.5, 0.3

#: The largest share of byte tokens, by script; vocabularies lack many characters of large scripts.
MOST_BYTES_LATIN, MOST_BYTES_OTHER = 0.1, 0.8

#: The fewest bits of token entropy, as of 11 tokens that occur equally often. Prose of 50 words has over 5.
LEAST_ENTROPY = 3.5

_SPACE, _NOT_SPACE = r"[\t-\r]", r"[^\t-\r ]"
_SYMBOLS = r"[#*$%&|<>]"


class Fertility:
    """Word statistics and token statistics of texts under one sentencepiece vocabulary."""

    def __init__(self, model_path: str):
        self._model = SentencePieceProcessor(model_file=model_path)
        self._cache = PieceCache(lambda words: self._model.encode(words, num_threads=1))
        self._is_byte = np.array([self._model.is_byte(i) for i in range(self._model.get_piece_size())])

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Columns with one value for each text."""
        split = pc.split_pattern(pc.replace_substring_regex(texts, _SPACE, " "), " ")
        counts = pc.list_value_length(split).to_numpy()
        pieces = split.flatten()
        real = pc.not_equal(pieces, "")
        counts = totals(real.to_numpy(zero_copy_only=False), counts)
        words = pieces.filter(real)
        ids, tokens = self._cache.ids(words)
        words = words.dictionary_encode()
        word, forms = words.indices.to_numpy(), words.dictionary
        letters = pc.utf8_length(pc.replace_substring_regex(forms, r"[^\pL\pN]+", "")).to_numpy()
        latin = pc.utf8_length(pc.replace_substring_regex(forms, r"[^\p{Latin}\pN]+", "")).to_numpy()
        per_text = totals(tokens, counts)
        return {
            "n_words": counts,
            "word_chars": totals(pc.utf8_length(forms).to_numpy()[word], counts),
            "n_symbols": pc.count_substring_regex(texts, _SYMBOLS).to_numpy(),
            "n_dup_lines": _repeated_lines(texts),
            "n_repeat_words": _words_in_repeated_windows(word, counts),
            "n_letters": totals(letters[word], counts),
            "n_latin": totals(latin[word], counts),
            "n_tokens": per_text,
            "n_byte_tokens": totals(self._is_byte[ids], per_text),
            "token_entropy": _entropy(ids, per_text),
        }


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    has_word = pc.match_substring_regex(lines.dictionary, _NOT_SPACE).to_numpy(zero_copy_only=False)
    line = lines.indices.to_numpy().astype(np.int64)
    held = has_word[line]
    first = np.unique(rows[held] * len(lines.dictionary) + line[held])
    return np.bincount(rows[held], minlength=len(texts)) - np.bincount(
        first // max(1, len(lines.dictionary)), minlength=len(texts)
    )


def _words_in_repeated_windows(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of three words found twice or more in that text."""
    rows = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(rows[2:] == rows[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    _, pairs = np.unique(words[:-1].astype(np.int64) << 32 | words[1:], return_inverse=True)
    windows = pairs[inside] << 32 | words[inside + 2]
    order = np.argsort(windows, kind="stable")  # equal windows of one text stay neighbours
    sorted_windows, sorted_rows = windows[order], rows[inside[order]]
    same = (sorted_windows[1:] == sorted_windows[:-1]) & (sorted_rows[1:] == sorted_rows[:-1])
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[inside[order[repeated]] + shift] = True
    return totals(covered, counts)


def _entropy(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's distribution of tokens; 0 without tokens."""
    rows = np.repeat(np.arange(len(counts)), counts)
    codes, n = np.unique(rows << 32 | ids, return_counts=True)
    weighted = np.bincount(codes >> 32, n * np.log2(n), minlength=len(counts))
    some = np.maximum(counts, 1)
    return np.log2(some) - weighted / some


WORD_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept")
TOKEN_COLUMNS = ("letters_per_token", "byte_share", "token_entropy")


def judged(found: dict[str, np.ndarray], languages: list[str]) -> dict[str, np.ndarray]:
    """The word statistics of ``Fertility.measure`` with the verdicts and the token statistics they rest on."""
    n_words, n_tokens = found["n_words"], np.maximum(found["n_tokens"], 1)
    base_failed = (n_words < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words)
    letters, byte_share = found["n_letters"] / n_tokens, found["n_byte_tokens"] / n_tokens
    latin = 2 * found["n_latin"] >= found["n_letters"]
    of_script = np.where(latin, LEAST_LETTERS_LATIN, LEAST_LETTERS_OTHER)
    least = np.where(latin, [LEAST_LETTERS.get(code, 0) for code in languages], 0)
    usual = (letters >= np.where(least > 0, least, of_script)) & (found["token_entropy"] >= LEAST_ENTROPY)
    usual &= byte_share <= np.where(latin, MOST_BYTES_LATIN, MOST_BYTES_OTHER)
    verdicts = {"base_failed": base_failed, "kept": ~base_failed & usual}
    tokens = {"letters_per_token": letters, "byte_share": byte_share, "token_entropy": found["token_entropy"]}
    return {name: found[name] for name in WORD_COLUMNS} | verdicts | tokens


def verdict(text: Column, language: Column, model_path: str) -> Column:
    """A struct of word statistics, verdicts and token statistics for each text, all from the row alone."""
    kinds = {"long": WORD_COLUMNS, "boolean": VERDICT_COLUMNS, "double": TOKEN_COLUMNS}
    fields = ", ".join(f"{name} {kind}" for kind, names in kinds.items() for name in names)

    @F.arrow_udf(fields)
    def judge_texts(texts: pa.Array, languages: pa.Array) -> pa.Array:
        model = vocabulary(Fertility, model_path)
        parts = []
        for part in slices(iter([pa.record_batch([texts, languages], names=["text", "language"])]), "text"):
            columns = judged(model.measure(part.column("text")), part.column("language").to_pylist())
            parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns)))
        return pa.concat_arrays(parts)

    return judge_texts(text, F.lower(F.trim(language)))


def judge(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, word statistics, a verdict and token statistics for every row of ``documents``.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows of three. Other texts are ``kept`` if their letters a token, byte
    share and token entropy lie in the band of their language, or of their script
    where ``lang`` is null or has no band. Null texts count as empty; repeated
    rows are judged alike. Only ``doc_id``, ``text`` and ``lang`` are read; an
    empty table gives no rows.
    """
    found = documents.select(F.col("doc_id").cast("long"), verdict(F.col("text"), F.col("lang"), model_path).alias("found"))
    return found.select("doc_id", "found.*")


def kept_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns; rows without doc_id are judged too."""
    return documents.where(verdict(F.col("text"), F.col("lang"), model_path)["kept"])
