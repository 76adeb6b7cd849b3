"""Token operators against the tokeniser libraries themselves, on whole texts."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickwise.llm import byte_bpe, id_files, packing, section_tokens


@pytest.fixture(scope="module")
def word_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_ids(tokenizer_dir):
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(str(tokenizer_dir / "byte_bpe_50k.tiktoken")))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@given(st.lists(st.integers(0, 2**32 - 1)))
@settings(deadline=None)
def test_values_round_trip(values):
    control, data = id_files.encode_values(np.array(values, np.uint32))
    assert id_files.decode_values(control, data, len(values)).tolist() == values
    assert len(control) == -(-len(values) // 4)


def test_id_files(documents, tokenizer_dir, word_ids):
    rows = id_files.id_file_digests(documents, str(tokenizer_dir / "word_bpe_49k.json")).orderBy("doc_id").collect()
    start = 0
    for row, source in zip(rows, documents.orderBy("doc_id").collect(), strict=True):
        ids = [*word_ids(source.text), 2]
        assert tuple(row) == (source.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_packing_covers_every_id_once_without_padding(documents, tokenizer_dir, word_ids):
    pieces = packing.pack_documents(documents, str(tokenizer_dir / "word_bpe_49k.json")).toPandas()
    for source in documents.collect():
        ids = [*word_ids(source.text), 1]
        own = pieces[pieces.doc_id == source.doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert [crc(ids[s : s + n]) for s, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    by_sequence = pieces.sort_values("offset").groupby("sequence_id").length
    assert (by_sequence.cumsum() - pieces.length).sort_index().equals(pieces.offset.sort_index())
    assert all(n <= 2048 and n & (n - 1) == 0 for n in by_sequence.sum())


def test_byte_encoding(documents, tokenizer_dir, byte_ids):
    found = byte_bpe.encoding_digests(documents, str(tokenizer_dir / "byte_bpe_50k.tiktoken")).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(found) == len(texts)
    for row in found:
        ids = byte_ids.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("separator", ["\n", " ", "or"])
def test_section_tokens(documents, tokenizer_dir, byte_ids, separator):
    found = section_tokens.section_token_counts(documents, str(tokenizer_dir / "byte_bpe_50k.tiktoken"), separator)
    got = {(r.doc_id, r.section): (r.n_bytes, r.n_tokens, r.n_shared) for r in found.collect()}
    want = {}
    for row in documents.collect():
        parts = (row.text or "").encode().split(separator.encode())
        sizes = [len(p) + len(separator) for p in parts[:-1]] + [len(parts[-1])]
        home = np.repeat(np.arange(len(sizes)), sizes)
        tokens, shared, at = [0] * len(sizes), [0] * len(sizes), 0
        for token in byte_ids.decode_tokens_bytes(byte_ids.encode_ordinary(row.text or "")):
            first, at = home[at], at + len(token)
            tokens[home[at - 1]] += 1
            shared[home[at - 1]] += first != home[at - 1]
        want |= {(row.doc_id, i): x for i, x in enumerate(zip(sizes, tokens, shared, strict=True))}
    assert got == want


def test_no_rows(documents, tokenizer_dir):
    none, words = documents.limit(0), str(tokenizer_dir / "word_bpe_49k.json")
    assert id_files.id_file_digests(none, words).count() == 0
    assert packing.pack_documents(none, words).count() == 0
