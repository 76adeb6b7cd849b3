"""Byte-level BPE encoding and decoding through a sentencepiece model built from the vocabulary.

A byte-level vocabulary is a list of byte strings by rank; the pair with the
lowest merged rank is merged first. That is sentencepiece's BPE if each byte is
spelled as one character, each piece scores its negative rank, and nothing is
normalised. So the model is written out directly, without training.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clickwise.llm.pieces import WORD_END, PieceCache, byte_alphabet, totals, vocabulary
from clickwise.llm.tables import slices

#: Splits a text before encoding, so that no token spans two of the matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as Unicode defines it, for Arrow's regular expressions.
_NOT_SPACE = r"[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank) in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def spelled(data: bytes) -> str:
    """``data`` with one printable character for each byte."""
    return data.decode("latin-1").translate(_alphabet())


@lru_cache(maxsize=1)
def _alphabet() -> dict[int, str]:
    return dict(enumerate(byte_alphabet()))


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model in which each token keeps its rank as its id."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=spelled(token), score=-float(rank), type=kinds.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)  # required, and never used: all bytes are tokens
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    trainer.vocab_size, trainer.unk_id = len(model.pieces), len(tokens)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteTokenizer:
    """Encodes whole texts to ranks and decodes ranks to bytes."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        tokens = read_ranks(ranks_path)
        self._model = SentencePieceProcessor(model_proto=piece_model(tokens))
        unicode_space = split_pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self._split = regex.compile(unicode_space).findall
        self._cache = PieceCache(self._encode_pieces)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens])

    def _encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        matches = [self._split(piece) for piece in pieces]
        encoded = iter(self._model.encode([spelled(m.encode()) for found in matches for m in found], num_threads=1))
        for found in matches:
            yield [token for _ in found for token in next(encoded)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in order, and how many each text has.

        No match of the split pattern goes on from a word into white space or
        punctuation, so each text is first cut there.
        """
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        cut = pc.replace_substring_regex(texts, f"({_NOT_SPACE})([ \n])", f"\\1{mark}\\2")
        pieces = pc.split_pattern(pc.replace_substring_regex(cut, WORD_END, f"\\1{mark}\\2"), mark)
        ids, lengths = self._cache.ids(pieces.flatten())
        return ids, totals(lengths, pc.list_value_length(pieces).to_numpy())

    def token_bytes(self, ids: np.ndarray) -> np.ndarray:
        """How many bytes of text each id stands for."""
        return self._lengths[ids]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in order, and how many each text has."""
        found = self._tokens.take(pa.array(ids))
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int64, len(found) + 1)
        last = np.cumsum(lengths)
        return np.frombuffer(data or b"", np.uint8, int(ends[-1])), ends[last] - ends[last - lengths]


def _sha256(data: np.ndarray, lengths: np.ndarray) -> list[str]:
    view, ends = memoryview(data.tobytes()), np.cumsum(lengths) * data.itemsize
    starts = ends - lengths * data.itemsize
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def encoding_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256), a row for each row
    of ``documents``; a null text counts as empty. The hashes cover the ids as
    little-endian 32-bit integers and the decoded bytes.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary(ByteTokenizer, ranks_path)
        for part in slices(batches, "text"):
            ids, lengths = tokenizer.encode(part.column("text"))
            decoded = tokenizer.decode(ids, lengths)
            columns = [part.column("doc_id"), pa.array(lengths), _sha256(ids.astype("<u4"), lengths), _sha256(*decoded)]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, columns)
