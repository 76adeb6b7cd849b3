import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Folder of the public tokeniser files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: null, empty, blank, repeated, copied and very long texts, under clashing column names."""
    words = [f"word{i % 97}x{i % 89}" for i in range(400)]
    near = [*words[:200], "changed", *words[201:]]
    shared = "This line stands in several made-up documents."
    texts = [
        None,
        "",
        " \n\t\n ",
        "a",
        "Ünïcödé Straße, it's 3.14 — 中文 🎉 x  y\r\n",
        " ".join(words),
        " ".join(near),
        " ".join(words),
        f"{shared}\nfirst {shared}",
        f"  {shared.upper()}\t\nsecond",
        f"third\n{shared}\n{shared}",
        "long " * 30_000,
        "x" * 50_000,
        "<|endoftext|> &amp; <b>\x00\x1f",
    ]
    rows = [(i, t, "en" if i % 3 else None, "source", i, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, position long, band long")
