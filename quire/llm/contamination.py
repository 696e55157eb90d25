"""Find and cut out passages of documents that come from a benchmark.

A benchmark item is looked for by all its windows of consecutive words. Each task lays the
documents of a slice out as word numbers, builds an index of them and searches all windows
backwards through it, so texts are neither shuffled nor joined with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.arrow import cuts
from quire.llm.phrase_index import PhraseIndex
from quire.session import cut_lineage

#: Words are letters of any script and ASCII digits; capital ASCII letters count as small ones.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
             for c in range(256))
#: Bytes of text indexed together, words of one index, and bytes of a text split at once.
SLICE_BYTES, INDEX_WORDS, PIECE_BYTES = 8_000_000, 2_000_000, 4_000_000
#: Bytes of benchmark text sent to the tasks at a time; a larger benchmark takes more passes.
PHRASE_BYTES = 8_000_000

FOUND = ("n_words long, n_hit long, items array<string>, "
         "spans array<struct<word: int, words: int, begin: int, end: int>>")
SPAN = pa.struct([(name, pa.int32()) for name in ("word", "words", "begin", "end")])


class Phrases:
    """The distinct word windows of benchmark items, and which items hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.ids = sorted({item for item, _ in items if item is not None})
        place = {item: i for i, item in enumerate(self.ids)}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1)
                     for word in (text or "").encode().translate(FOLD).split()]
            for start in range(max(1, len(words) - width + 1) if words else 0):
                held = owners.setdefault(tuple(words[start:start + width]), set())
                if item is not None:
                    held.add(place[item])
        self.lengths = np.array([len(window) for window in owners], dtype=np.int64)
        self.windows = np.zeros((len(owners), width), dtype=np.int64)
        for row, window in enumerate(owners):
            self.windows[row, width - len(window):] = window
        self.owned = np.array([len(held) for held in owners.values()], dtype=np.int64)
        self.owners = np.array([i for held in owners.values() for i in held], dtype=np.int64)

    def codes(self, text: bytes) -> np.ndarray:
        """Number of each word of a text, 0 for words that no window holds."""
        text, start, parts = text.translate(FOLD), 0, [np.empty(0, dtype=np.int64)]
        while start < len(text):
            end = text.find(b" ", start + PIECE_BYTES)
            words = text[start:end if end >= 0 else None].split()
            parts.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
            start = end if end >= 0 else len(text)
        return np.concatenate(parts)

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and window of every occurrence in ``codes``, which end with a 0. Only
        stretches of known words that are long enough for some window are indexed."""
        ends = np.flatnonzero(codes == 0)
        lengths = np.diff(ends, prepend=-1)  # each counts the 0 that ends it
        wide = np.repeat(lengths > self.lengths.min(), lengths)
        where, at, window = np.flatnonzero(wide), [], []
        held, overlap = codes[where], self.windows.shape[1] - 1
        for start in range(0, len(held), INDEX_WORDS):
            part = np.append(held[start:start + INDEX_WORDS + overlap], 0)
            found, phrase = PhraseIndex(part).occurrences(self.windows)
            at.append(where[found + start])
            window.append(phrase)
        if not at:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        return np.concatenate(at), np.concatenate(window)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add to each document which of its words stand in a passage of a benchmark item.

    A passage is any ``width`` consecutive words of an item, or a whole item of fewer words.
    Needs ``text`` in ``docs``, ``item_id`` and ``text`` in ``benchmark``. All rows and other
    columns of ``docs`` stay; columns named as the new ones are replaced:

    * ``n_words`` and ``n_hit``: words of the text, and those in a passage;
    * ``items``: ids of the items found, as texts in ascending order, each once;
    * ``spans``: passages, merged where they touch or overlap, with number of their first
      ``word`` (from 0), number of ``words``, and the characters from ``begin`` up to ``end``.

    Null and empty texts have no words. Items without words are never found; items without an
    id are found but not listed. The benchmark goes to the tasks in blocks of ``PHRASE_BYTES``,
    and each block takes a pass over the documents.
    """
    found = docs.drop("n_words", "n_hit", "items", "spans")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // PHRASE_BYTES))
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item, text), {blocks})") == block).collect()
        found = _search(found, Phrases([tuple(row) for row in rows], width), block > 0)
        if blocks > 1:
            found = cut_lineage(found)
    return found


def without_passages(found: DataFrame) -> DataFrame:
    """The result of ``find_passages`` with its passages cut out of ``text``."""
    return found.withColumn("text", F.expr("""
        aggregate(spans, struct('' AS kept, 0 AS done),
            (past, span) -> struct(
                concat(past.kept, substring(text, past.done + 1, span.begin - past.done)) AS kept,
                span.end AS done),
            past -> concat(past.kept, substring(text, past.done + 1)))"""))


def _search(docs: DataFrame, phrases: Phrases, again: bool) -> DataFrame:
    """One pass; ``again`` if the rows carry the finds of earlier passes."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    kept = docs.drop("n_words", "n_hit", "items", "spans") if again else docs
    schema = StructType([*kept.schema, *StructType.fromDDL(FOUND)])
    width, text_at = len(kept.columns), kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in cuts(batch.column(text_at).cast(pa.binary()), SLICE_BYTES):
                part = batch.slice(start, end - start)
                texts = part.column(text_at).cast(pa.binary()).to_pylist()
                past = part.columns[-2:] if again else None
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:width], *_found(texts, shared.value, past)],
                    names=schema.names)

    return docs.select(*kept.columns, *(["items", "spans"] if again else [])).mapInArrow(run, schema)


def _found(texts: list[bytes | None], phrases: Phrases, past: list[pa.Array] | None) -> list[pa.Array]:
    """The new columns for some texts, added to the ``items`` and ``spans`` found before."""
    codes = [phrases.codes(text or b"") for text in texts]
    sizes = np.array([len(part) for part in codes], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a 0 follows each text
    flat = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
    for start, part in zip(starts.tolist(), codes, strict=True):
        flat[start:start + len(part)] = part
    edges = np.zeros(len(flat) + 1, dtype=np.int64)
    items = [set(old) for old in past[0].to_pylist()] if past else [set() for _ in texts]
    if len(phrases.windows):
        at, window = phrases.occurrences(flat)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + phrases.lengths[window], -1)
        _add_items(items, np.searchsorted(starts, at, "right") - 1, window, phrases)
    if past:
        for start, old in zip(starts.tolist(), past[1].to_pylist(), strict=True):
            for span in old:
                edges[start + span["word"]] += 1
                edges[start + span["word"] + span["words"]] -= 1
    hit = np.cumsum(edges) > 0
    bounds = np.flatnonzero(np.diff(hit, prepend=False))
    first, last = bounds[0::2], bounds[1::2]
    owner = np.searchsorted(starts, first, "right") - 1
    hits = np.bincount(owner, last - first, len(texts)).astype(np.int64)
    first = first - starts[owner]
    last = last - starts[owner]
    held = np.searchsorted(owner, np.arange(len(texts) + 1))
    places = [_characters(texts[i], first[held[i]:held[i + 1]], last[held[i]:held[i + 1]])
              for i in np.unique(owner).tolist()]
    begin, end = np.concatenate(places, axis=1) if places else np.empty((2, 0))
    spans = pa.StructArray.from_arrays(
        [pa.array(column, pa.int32()) for column in
         (first, last - first, begin.astype(np.int64), end.astype(np.int64))], fields=list(SPAN))
    return [pa.array(sizes), pa.array(hits), pa.array(map(sorted, items), pa.list_(pa.string())),
            pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans)]


def _add_items(items: list[set[str]], doc: np.ndarray, window: np.ndarray, phrases: Phrases) -> None:
    pairs = np.unique(doc * len(phrases.windows) + window)
    doc, window = np.divmod(pairs, len(phrases.windows))
    owned = phrases.owned[window]
    begin = (np.cumsum(phrases.owned) - phrases.owned)[window]
    inside = np.arange(owned.sum()) - np.repeat(np.cumsum(owned) - owned, owned)
    found = np.unique(np.repeat(doc, owned) * len(phrases.ids)
                      + phrases.owners[np.repeat(begin, owned) + inside])
    for i, item in zip(*(part.tolist() for part in np.divmod(found, max(1, len(phrases.ids)))),
                       strict=True):
        items[i].add(phrases.ids[item])


def _characters(text: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Characters where the spans from word ``first`` up to word ``last`` begin and end."""
    inside = np.frombuffer(text.translate(FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    bounds = np.stack([edges[0::2][first], edges[1::2][last - 1]], axis=1).ravel()
    places, done, count = [], 0, 0
    for bound in bounds.tolist():
        count += len(text[done:bound].decode("utf-8", "replace"))
        places.append(count)
        done = bound
    return np.array(places, dtype=np.int64).reshape(-1, 2).T
