"""Tokenise texts piece by piece, encoding each distinct piece once.

Most of a text's words occur many times in a corpus. Texts are cut at points
where no token can span the cut, Arrow finds the distinct pieces of a batch, and
only those not met before in this Python worker go to the tokeniser. The ids of
a whole text are those of its pieces, joined by numpy.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Beyond this many pieces or ids, a worker forgets those met in one batch only, so that its memory stays bounded.
MOST_PIECES, MOST_IDS = 250_000, 2_500_000

#: Where a word meets punctuation other than an apostrophe.
WORD_END = r"([A-Za-z])([!-&(-/:-@\[-`{-~])"

#: Letters that are one character each in every normal form and have a lower case of one character.
_LATIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


@lru_cache(maxsize=1)
def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from U+0100 on.
    """
    others = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(others)) for b in range(256)]


class PieceCache:
    """Encodes distinct pieces with ``encode`` and keeps their ids for later batches."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._slots: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("i", [0])
        self._met_again: set[str] = set()

    def _add(self, piece: str, ids: Iterable[int]) -> None:
        self._slots[piece] = len(self._slots)
        self._ids.extend(ids)
        self._ends.append(len(self._ids))

    def _forget(self) -> None:
        slots, ids, ends, kept = self._slots, self._ids, self._ends, self._met_again
        self._slots, self._ids, self._ends, self._met_again = {}, array("I"), array("i", [0]), set()
        if len(kept) < MOST_PIECES // 2:
            for piece in kept:
                if len(piece) < 100:
                    self._add(piece, ids[ends[slots[piece]] : ends[slots[piece] + 1]])

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in order, and how many each piece has."""
        if len(self._slots) > MOST_PIECES or len(self._ids) > MOST_IDS:
            self._forget()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [piece for piece in distinct if piece not in self._slots]
        self._met_again.update(self._slots.keys() & distinct)
        for some in batched(missing, 4096):  # few lists at a time keep Python's garbage collector quiet
            for piece, ids in zip(some, self._encode(list(some)), strict=True):
                self._add(piece, ids)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int32, len(distinct))[coded.indices.to_numpy()]
        ends = np.array(self._ends)
        known = pa.LargeListArray.from_arrays(ends.astype(np.int64), np.array(self._ids, dtype=np.uint32))
        return known.take(pa.array(slots)).flatten().to_numpy(), (ends[1:] - ends[:-1])[slots]


def totals(values: np.ndarray, group_lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive groups, of which some may be empty."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(group_lengths)
    return sums[ends] - sums[ends - group_lengths]


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file of the tokenizers library; names of special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTokenizer:
    """A vocabulary of lower-cased words (BPE with word ends) over whole texts.

    White space is never part of its tokens, and a word ends where punctuation
    follows (apostrophes aside), so texts may be cut at both places.
    """

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._alphabet = dict(enumerate(byte_alphabet()))
        self._cache = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        model, tokenizer = self._tokenizer.model, self._tokenizer
        for piece in pieces:
            if _LATIN_WORD(piece):  # a single word for the model: normalising and splitting would change nothing else
                spelled = piece.lower()
                if not spelled.isascii():
                    spelled = spelled.encode().decode("latin-1").translate(self._alphabet)
                yield [token.id for token in model.tokenize(spelled)]
            else:
                yield tokenizer.encode(piece, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in order, and how many each text has."""
        apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), WORD_END, r"\1 \2")
        pieces = pc.split_pattern(apart, " ")
        ids, lengths = self._cache.ids(pieces.flatten())
        return ids, totals(lengths, pc.list_value_length(pieces).to_numpy())


@lru_cache(maxsize=1)
def vocabulary[T](kind: Callable[[str], T], path: str) -> T:
    """``kind(path)``, with what it has learnt so far. A worker keeps one: the next takes the place of the last."""
    forget_vocabulary()
    return kind(path)


def forget_vocabulary() -> None:
    """Free what this worker has learnt for an earlier step that used a vocabulary."""
    if vocabulary.cache_info().currsize:
        vocabulary.cache_clear()
        pa.default_memory_pool().release_unused()
