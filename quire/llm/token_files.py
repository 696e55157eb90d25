"""Token ids in Parquet files made for selective reads.

One row per document in ascending ``doc_id`` order: ``doc_id``, ``n_tokens`` and ``before`` (ids
earlier in the same file) delta-encoded, ``tokens`` a dictionary-encoded list. Row groups and
pages are small enough that the page index leads a reader of one document, or of a range, to a
few pages; a reader of the metadata columns never touches the tokens.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.arrow import cuts

#: Words whose ids a worker remembers from slice to slice.
CACHED_WORDS = 500_000
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 8_000_000

LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "500",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#before": "false",
    "compression": "zstd",
}


def _letters() -> dict[int, str]:
    """The character that stands for each byte in files of byte-level tokens: printable ones
    stand for themselves, the others for those from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordTokens:
    """Ids by the tokenizers library for a file whose pre-tokenizer drops white space. Words
    are then encoded independently, so each distinct word is encoded once. Where the file also
    ignores case and parts letters from full stops and commas, words of letters go straight to
    its merges."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.letters = self.tokenizer.model, _letters()
        if self._ids(["a \n b"]) != self._ids(["a", "b"]):
            raise ValueError("the tokenizer doesn't drop white space")
        parts = ["ab", ",", "cdé", "."]
        self.folds = (ids := self._ids(["Ab, cDÉ."])) == self._ids(parts) and (
            pack(f"<{len(ids)}I", *ids) == b"".join(map(self._merged, parts)))
        self.marks = {mark: (mark.encode(), self._merged(mark)) for mark in ".,"} if self.folds else {}
        self.special = [token.content.lower().encode()
                        for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {b"": b""}

    def _ids(self, words: list[str]) -> list[int]:
        return self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).ids

    def _merged(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids)

    def fold(self, text: bytes | None) -> bytes:
        """The text in small letters where that changes no ids."""
        text = text or b""
        # Combining marks (U+0300 to U+036F) join small and capital letters differently.
        if self.folds and b"\xcc" not in text and b"\xcd" not in text:
            folded = text.lower()
            if not any(special in folded for special in self.special):
                return folded
        return text

    def learn(self, words: list[bytes]) -> None:
        """Encode words into the cache."""
        others = []
        for word, name in zip(words, b"\n".join(words).decode().split("\n"), strict=True):
            mark = self.marks.get(name[-1:]) if name[-2:-1].isalpha() else None
            if mark:
                word, name = word[:-1], name[:-1]
            ids = self.words.get(word)
            if ids is None and self.folds and name.isalpha() and name == name.lower() and (
                    name.isascii() or unicodedata.is_normalized("NFC", name)):
                ids = self.words[word] = self._merged(name)
            if ids is None:
                others.append(word + mark[0] if mark else word)
            elif mark:
                self.words[word + mark[0]] = ids + mark[1]
        for start in range(0, len(others), 50_000):
            some = others[start:start + 50_000]
            coded = self.tokenizer.encode([word.decode() for word in some], is_pretokenized=True,
                                          add_special_tokens=False)
            packed = np.array(coded.ids, dtype="<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(coded.word_ids, dtype=np.int64),
                                        np.arange(len(some) + 1))).tolist()
            for word, begin, end in zip(some, ends[:-1], ends[1:], strict=True):
                self.words[word] = packed[begin:end]

    def encode(self, texts: list[bytes | None], end_id: int) -> pa.ListArray:
        """Ids of each text, followed by ``end_id``. Arrow parts the texts into words and numbers
        the distinct ones; only those are looked up."""
        _, ends, data = pa.array([self.fold(text) for text in texts], pa.binary()).buffers()
        split = pa.compute.ascii_split_whitespace(
            pa.StringArray.from_buffers(len(texts), ends, data or pa.py_buffer(b"")))
        numbered = split.flatten().dictionary_encode()
        _, ends, data = numbered.dictionary.buffers()
        ends, data = np.frombuffer(ends, np.int32)[:len(numbered.dictionary) + 1].tolist(), bytes(data)
        distinct = [data[begin:end] for begin, end in zip(ends[:-1], ends[1:], strict=True)]
        self.learn([word for word in distinct if word not in self.words])
        known = [*map(self.words.__getitem__, distinct), pack("<I", end_id)]
        table = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, known)]) // 4, pa.int32()),
            pa.array(np.frombuffer(b"".join(known), np.int32)))
        while len(self.words) > CACHED_WORDS:  # frequent words were met early; the last may go
            self.words.popitem()
        bounds = split.offsets.to_numpy()
        order = np.insert(numbered.indices.to_numpy(), bounds[1:], len(distinct))
        ids = table.take(pa.array(order))
        places = ids.offsets.to_numpy()[bounds + np.arange(len(bounds))]
        return pa.ListArray.from_arrays(pa.array(places, pa.int32()), ids.values)


_encoders: dict[str, WordTokens] = {}


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id``, and write the rows to ``path``, which must
    not exist yet.

    Needs ``doc_id`` and ``text``; other columns are not written. A null or blank text has
    only its end id. Repeated rows are all written; null doc_ids come first. Texts are sorted
    before they are encoded, so ranges are drawn without running the tokenizer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _encoders:
            _encoders.clear()
            _encoders[shared.value] = WordTokens(shared.value)
        done = 0  # a task writes one file
        for batch in batches:
            for start, end in cuts(batch.column(1), SLICE_BYTES):
                part = batch.slice(start, end - start)
                tokens = _encoders[shared.value].encode(part.column(1).to_pylist(), end_id)
                ends = done + tokens.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)), pa.array(ends[:-1]), tokens],
                    names=["doc_id", "n_tokens", "before", "tokens"])
                done = int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "doc_id long, n_tokens long, before long, tokens array<int>")
     .write.options(**LAYOUT).option("maxRecordsPerFile", 0).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tokens`` and ``start``, the number of ids of all documents before.
    A filter on ``doc_id`` or ``n_tokens`` reaches the files, so other documents' tokens stay unread."""
    rows = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    return _with_starts(spark, path, rows).select("doc_id", "n_tokens", "tokens", "start")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (unsigned, of the ids as
    little-endian unsigned 32-bit integers) of each document in the files."""
    rows = spark.read.parquet(path).select(
        "doc_id", "n_tokens", "before", F.col("_metadata.file_name").alias("file"), "tokens")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(4)
            flat, ends = tokens.flatten().to_numpy(), tokens.offsets.to_numpy()
            ends = (ends - ends[0]).tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sums, pa.int64())],
                names=["doc_id", "n_tokens", "before", "file", "ids_crc32"])

    summed = rows.mapInArrow(
        check, "doc_id long, n_tokens long, before long, file string, ids_crc32 long")
    return _with_starts(spark, path, summed).select("doc_id", "start", "n_tokens", "ids_crc32")


def _with_starts(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add ``start``: the ids before a row in its file, on top of those of the files before it.
    Spark numbers the files in the order of their ranges."""
    held = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.sum("n_tokens").alias("held")))
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = held.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    return rows.join(bases, "file").withColumn("start", F.col("base") + F.col("before"))
