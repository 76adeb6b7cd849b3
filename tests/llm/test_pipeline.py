"""The stages from raw documents to packed sequences, against their single steps."""

import random

import corpus_pipeline
from clickwise.llm import fertility, packing


def test_stages_pass_on_what_they_keep(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizer_dir))
    rng = random.Random(6)
    words = "the river market teacher window garden morning story number letter water people stone under after house".split()
    texts = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(6)]
    notice = "This made-up notice stands in several documents."
    rows = [(i, f"{text}\n{notice}", "en", "a") for i, text in enumerate(texts)]
    rows += [(10, texts[0] + " end", "en", "a"), (11, "too short", "en", "a"), (12, None, "en", "a"), (None, texts[1][::-1], "en", "a"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    quality, lines, near, packed = (stage for _, stage in corpus_pipeline.STAGES)

    good = quality(spark, docs, "")
    kept = {r.doc_id for r in fertility.judge(docs, str(tokenizer_dir / "piece_bpe_32k.model")).where("kept").collect()}
    assert {r.doc_id for r in good.collect()} == kept == {*range(6), 10, None}
    shorter = lines(spark, good, "")
    assert {r.doc_id for r in shorter.collect() if notice in r.text} == {5}
    first = near(spark, shorter, "")
    assert sorted(str(r.doc_id) for r in first.collect()) == ["0", "1", "2", "3", "4", "5", "None"]
    assert good.columns == shorter.columns == first.columns == docs.columns

    pieces = packed(spark, first, "").collect()
    alone = packing.pack_documents(first, str(tokenizer_dir / "word_bpe_49k.json")).collect()
    assert sum(r.length for r in pieces) == sum(r.length for r in alone)
    assert {r.doc_id for r in pieces} == {*range(6), None}


def test_no_documents(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizer_dir))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
