"""Benchmark passages in documents against a word-by-word search. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quire.llm import contamination
from quire.llm.phrase_index import PhraseIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {code: code + 32 for code in range(65, 91)}


def plain_passages(text, windows):
    """Words, hit words, items and merged spans of a text, by trying every place."""
    found = list(WORD.finditer((text or "").translate(SMALL)))
    words, hit, items = [m.group() for m in found], set(), set()
    for start in range(len(words)):
        for window, owners in windows.items():
            if tuple(words[start:start + len(window)]) == window:
                hit.update(range(start, start + len(window)))
                items |= owners
    firsts = [i for i in sorted(hit) if i - 1 not in hit]
    lasts = [i for i in sorted(hit) if i + 1 not in hit]
    spans = [(a, b - a + 1, found[a].start(), found[b].end()) for a, b in zip(firsts, lasts, strict=True)]
    return len(words), len(hit), sorted(items), spans


@pytest.fixture(scope="module")
def benchmark_rows():
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(14)))
            for i in range(9)]
    return rows + [(9, rows[0][1]), (9, rows[0][1]), (None, "only here"), (11, None), (12, ""),
                   (13, "Émile's  naïve-café"), (14, "zz zz"), (15, " ... ")]


@pytest.fixture(scope="module")
def texts(benchmark_rows):
    rng, texts = random.Random(5), [None, "", " \n", "zz", "zz zz zz zz", "x only HERE", "日本 ZZ-zz. 日本",
                                    "Émile s NAÏVE café", "émile s naïve café", "a\x00b"]
    for i in range(120):
        words = [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(1, 60))]
        if i % 3:
            passage = rng.choice(benchmark_rows[:9])[1].split()
            cut = rng.randint(0, 8)
            words[5:5] = passage[cut:cut + rng.randint(4, 14)]
        texts.append(rng.choice([" ", "  ", ", ", "\n"]).join(words))
    return texts


@pytest.mark.parametrize("width, block_bytes", [(10, 8_000_000), (3, 150)])
def test_passages_equal_plain_search(spark, monkeypatch, benchmark_rows, texts, width, block_bytes):
    monkeypatch.setattr(contamination, "PHRASE_BYTES", block_bytes)
    windows: dict[tuple, set] = {}
    for item, text in benchmark_rows:
        words = WORD.findall((text or "").translate(SMALL))
        for start in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[start:start + width]), set()).update(
                set() if item is None else {str(item)})
    docs = spark.createDataFrame([(text, i, i, "kept") for i, text in enumerate(texts)],
                                 "text string, doc_id long, spans long, _text string").repartition(3)
    found = contamination.find_passages(
        docs, spark.createDataFrame(benchmark_rows, "item_id long, text string"), width)
    clean = {row.doc_id: row.text for row in contamination.without_passages(found).collect()}
    rows = found.collect()
    assert len(rows) == len(texts) and {row["_text"] for row in rows} == {"kept"}
    for row in rows:
        expected = plain_passages(row.text, windows)
        assert (row.n_words, row.n_hit, row.items, [tuple(span) for span in row.spans]) == expected
        left = row.text
        for _, _, begin, end in reversed(expected[3]):
            left = left[:begin] + left[end:]
        assert clean[row.doc_id] == left


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row)[2:] for row in contamination.find_passages(docs, none).collect()] == [(2, 0, [], [])]
    assert contamination.find_passages(docs.limit(0), none).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 4, 3000)
    codes[1000:1500] = codes[200:700]  # a long repeat
    codes[-1] = 0
    suffixes = [tuple((c or i - 5000) for i, c in enumerate(codes[p:].tolist(), p)) for p in range(800, 1100)]
    order = [p - 800 for p in suffix_order(codes).tolist() if 800 <= p < 1100]
    assert order == sorted(range(300), key=suffixes.__getitem__)
    phrases = np.array([[0, 0, 1], [0, 3, 3], [1, 2, 3], [2, 2, 2], [0, 7, 1], [1, 9, 9]])
    at, which = PhraseIndex(codes).occurrences(phrases)
    wanted = {(p, i) for i, phrase in enumerate(phrases) for p in range(len(codes))
              if (word := phrase[phrase > 0]).tolist() == codes[p:p + len(word)].tolist()}
    assert len(at) == len(wanted) and set(zip(at.tolist(), which.tolist(), strict=True)) == wanted
