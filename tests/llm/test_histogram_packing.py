"""Histogram packing against the tokenizer library.  All texts are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanbook.llm import histogram_packing as hp

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "the Rain in Spain's plain, 42 falls ÉTÉ MAINLY! don't a<|endoftext|>b x\x1cy ΣΑΣ 한국어 ½ \x00 …".split(" ")


def made_up_texts(n: int) -> list[str | None]:
    rng = np.random.default_rng(7)
    sizes = [0, 1, 40_000, *rng.integers(1, 1500, n - 3)]
    texts = [" ".join(rng.choice(WORDS, size)) for size in sizes]
    return [None, "", " \n\t ", "　a\x85b\r\n", texts[5], texts[5], *texts]


@pytest.mark.parametrize("per_task", [100_000, 40])
def test_every_token_lies_in_one_piece(spark, per_task):
    texts = made_up_texts(150)
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, ids string")
    pieces = hp.pack_by_histogram(docs, PATH, pieces_per_task=per_task).toPandas()
    library = Tokenizer.from_file(PATH)
    for doc_id, own in pieces.groupby(pieces.doc_id.fillna(-1)):
        text = "no id" if doc_id < 0 else texts[int(doc_id)]
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = own.sort_values("start")
        assert (own.doc_tokens == len(ids)).all() and own.length.sum() == len(ids)
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        cut = [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)]
        assert own.ids_crc32.tolist() == cut
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 4096


def test_little_padding(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(600))), "doc_id long, text string")
    full = hp.pack_by_histogram(docs, PATH).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    padding = sum(4096 - n for n in full if n & (n - 1))
    assert padding < 0.01 * full.sum()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert hp.pack_by_histogram(docs, PATH).collect() == []


def test_least_squares_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.random((12, 30)), rng.normal(size=12)
        x = hp.nonnegative_least_squares(a, b)
        gain = a.T @ (b - a @ x)
        assert (x >= 0).all() and (gain < 1e-5).all() and np.abs(gain[x > 0]).max(initial=0) < 1e-5


def test_full_windows_are_full_and_shallow():
    windows = hp.full_windows(16, 4)
    assert (np.arange(17) @ windows == 16).all() and windows.sum(axis=0).max() == 4
    plain = {(a, b, c, d) for a in range(17) for b in range(a, 17) for c in range(b, 17) for d in range(c, 17)
             if a + b + c + d == 16 and all(size == 0 or size >= 4 for size in (a, b, c, d))}
    assert windows.shape[1] == len(plain)
