"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Words recur, and finding their tokens is most of the work, so the count of a word is remembered.
A word is cut where white space follows another character: no token crosses that place.

A chunk that starts or ends inside a word gets wrong tokens there. Neighbouring chunks
therefore overlap, and are spliced at a position where both have a token boundary that is
proven stable: a white space character after another character. The pre-tokenizer always
breaks there and reads on without regard to what came before, so the tokens on either side
are those of the whole text. Where an overlap holds no such place it is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from quire.llm.arrow import map_slices

STABLE = re.compile(r"(?<=\S)[ \t\n\r]")
WORD_START = re.compile(r"(?<=\S)(?=[ \t\n\r])")


def splits_at_words(definition: str) -> bool:
    """Whether the words of a text have the same tokens alone as in the text."""
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    return (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not parts.get("normalizer")
            and not any(token["rstrip"] or re.search(r"\s", token["content"])
                        for token in parts.get("added_tokens") or []))


class WordCounts(dict):
    """Tokens by word, counted with ``count`` when a word is first met. Long words are not kept,
    and all are forgotten at ``most`` words, so the memory is bounded."""

    def __init__(self, count: Callable[[str], int], most: int = 500_000, longest: int = 50):
        super().__init__()
        self.count, self.most, self.longest = count, most, longest

    def __missing__(self, word: str) -> int:
        tokens = self.count(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = tokens
        return tokens


class ChunkedCounter:
    """Counts tokens of a byte-level BPE file (``definition`` is its JSON text)."""

    def __init__(self, definition: str, chunk: int, overlap: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.by_word = splits_at_words(definition)
        self.words = WordCounts(lambda word: len(self.encode(word)))

    def encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            if self.by_word:
                return sum(map(self.words.__getitem__, WORD_START.split(text)))
            return len(self.encode(text))
        total, start, counted, end = 0, 0, 0, self.chunk
        left = self.encode(text[start:end])
        while end < len(text):
            spliced = self._next(text, start, counted, end, left)
            if spliced is None:  # no stable place since the last splice: take more text at once
                end = min(len(text), start + 2 * (end - start))
                left = self.encode(text[start:end])
                continue
            splice, right_start, right = spliced
            total += self._index(left, splice - start) - self._index(left, counted - start)
            start, counted, left = right_start, splice, right
            end = min(len(text), start + self.chunk + self.overlap)
        return total + len(left) - self._index(left, counted - start)

    def _next(self, text: str, start: int, counted: int, end: int,
              left: Encoding) -> tuple[int, int, Encoding] | None:
        """The splice with the chunk that follows, the place where that chunk starts, and its
        encoding; the overlap doubles until it holds a common stable boundary."""
        overlap = self.overlap
        while True:
            right_start = max(counted, end - overlap)
            places = [m.start() for m in STABLE.finditer(text, right_start + 1, end)]
            if places:
                right_end = min(len(text), right_start + self.chunk + self.overlap)
                right = self.encode(text[right_start:max(right_end, end)])
                for place in reversed(places):
                    if (self._index(left, place - start) is not None
                            and self._index(right, place - right_start) is not None):
                        return place, right_start, right
            if right_start == counted:
                return None
            overlap *= 2

    @staticmethod
    def _index(encoding: Encoding, place: int) -> int | None:
        """The token that starts at this character, if one does."""
        if place == 0:
            return 0
        token = encoding.char_to_token(place)
        return token if token is not None and encoding.token_to_chars(token)[0] == place else None


_counters: dict[tuple, ChunkedCounter] = {}


def _counter(*settings) -> ChunkedCounter:
    if settings not in _counters:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        _counters.clear()
        _counters[settings] = ChunkedCounter(*settings)
    return _counters[settings]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, chunk: int = 20_000,
                 overlap: int = 200) -> DataFrame:
    """Count the tokens of every whole text as the tokenizers library does for a byte-level
    BPE file, without added begin or end tokens; special strings in a text count as the
    library reads them.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text counts
    as empty. ``chunk`` and ``overlap`` are in characters and don't change the counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def count(columns):
        ids, texts = columns
        counter = _counter(shared.value, chunk, overlap)
        return (ids, [len(text or b"") for text in texts],
                [counter.count((text or b"").decode()) for text in texts])

    counted = map_slices(docs.select("doc_id", F.col("text").cast("binary")), count,
                         "doc_id long, n_bytes long, n_tokens long", 1)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
