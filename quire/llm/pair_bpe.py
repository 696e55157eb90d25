"""Byte-pair encoding with an index of pair occurrences.

All new words of a slice of documents are laid out as one chain of symbols. An index maps
each mergeable pair to all its positions in the chain. Ranks that have positions are applied
in ascending order, each to all its positions at once; a merge makes new pairs next to it,
whose positions join the lists of their ranks. Words seen before come from a bounded cache.

The merge list must be in training order: every merge makes a token no other merge makes,
out of parts made before it. A merge then never makes a pair of a lower rank, so applying a
rank everywhere at once gives what word-by-word merging gives.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from quire.llm.arrow import cuts, map_slices

#: Words whose ids a worker remembers from slice to slice.
CACHED_WORDS = 300_000
#: Bytes of text whose new words are merged together; fewer where whole rows are carried along.
SLICE_BYTES, ROW_SLICE_BYTES = 6_000_000, 2_000_000


class PairIndexEncoder:
    """Encode and decode texts by the vocabulary and merges of a ``tokenizers`` JSON file
    whose pre-tokenizer never joins text across white space (``definition`` is its text). Without
    ``decodes`` it only gives ids, for less memory."""

    def __init__(self, definition: str, decodes: bool = True):
        spec = json.loads(definition)
        model = spec["model"]
        if (model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback")
                or model.get("continuing_subword_prefix") or model.get("ignore_merges")
                or not model.get("end_of_word_suffix") or spec.get("decoder")):
            raise ValueError("needs a plain BPE file with word ends and no decoder")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: token.encode() for token, i in [*vocab.items(), *self.special.items()]
                      if decodes}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.inner = np.full(1024, -1, dtype=np.int64)
        self.last = np.full(1024, -1, dtype=np.int64)
        for token, i in vocab.items():
            if len(token) == 1:
                self.inner[ord(token)] = i
            elif len(token) == 1 + len(end) and token.endswith(end):
                self.last[ord(token[0])] = i
        self._load_merges([tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                           for m in model["merges"]], vocab)
        self.words: dict[bytes, tuple[bytes, bytes]] = {}

    def _load_merges(self, merges: list[tuple[str, str]], vocab: dict[str, int]) -> None:
        made = {}
        for rank, (a, b) in enumerate(merges):
            if a + b in made or max(made.get(a, -1), made.get(b, -1)) >= rank:
                raise ValueError(f"merge {rank} is out of training order")
            made[a + b] = rank
        self.width = max(vocab.values()) + 1
        self.first = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.second = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.result = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        keys = self.first * self.width + self.second
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the pair doesn't merge."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], -1)

    def learn(self, words: list[bytes]) -> None:
        """Encode words into the cache."""
        plain = [word for word in words if b"<|" not in word]
        ids, cuts = self._encode_parts([word.decode() for word in plain])
        self._remember(plain, ids, cuts)
        for word in words:
            if b"<|" in word:
                parts = [x for x in self.split_special.split(word.decode()) if x]
                found = [np.array([self.special[x]]) if x in self.special
                         else self._encode_parts([x])[0] for x in parts]
                ids = np.concatenate(found)
                self._remember([word], ids, np.array([0, len(ids)]))

    def _remember(self, words: list[bytes], ids: np.ndarray, cuts: np.ndarray) -> None:
        packed, cuts = ids.astype("<u4").tobytes(), cuts.tolist()
        names = list(map(self.names.__getitem__, ids.tolist())) if self.names else []
        for word, begin, end in zip(words, cuts[:-1], cuts[1:], strict=True):
            self.words[word] = packed[4 * begin:4 * end], b" ".join(names[begin:end])

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin and end; texts hold
        no ASCII white space."""
        pieces, owner = [], []
        for start in range(0, len(texts), 20_000):
            some = texts[start:start + 20_000]
            normal = self.normalizer.normalize_str(" ".join(some))
            if normal.count(" ") == len(some) - 1:
                found = self.pre_tokenizer.pre_tokenize_str(normal)
                spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
                begins = np.array([offset[0] for _, offset in found], dtype=np.int64)
                owner.append(np.searchsorted(spaces, begins) + start)
                pieces += [piece for piece, _ in found]
            else:  # white space beyond ASCII inside some word
                for i, text in enumerate(some, start):
                    found = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
                    owner.append(np.full(len(found), i))
                    pieces += [piece for piece, _ in found]
        if not pieces:
            return np.empty(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        lengths = np.array([len(piece) for piece in pieces])
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.last[codes[ends]]
        symbols, alive = self._merge(symbols, ends)
        owner = np.repeat(np.concatenate(owner), lengths)[alive]
        return symbols[alive], np.searchsorted(owner, np.arange(len(texts) + 1))

    def _merge(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a chain of symbols whose words end at ``ends``. Returns the
        symbols and which positions still hold one."""
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends] = -1
        before[np.append(0, ends[:-1] + 1)] = -1
        alive = np.ones(size, dtype=bool)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def post(left: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            ranks = self.ranks(symbols[left], symbols[after[left]])
            left, ranks = left[ranks >= 0], ranks[ranks >= 0]
            if not len(left):
                return
            order = np.argsort(ranks, kind="stable")
            left, ranks = left[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(left)], strict=True):
                rank = int(ranks[begin])
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(left[begin:end])

        post(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            first, second = self.first[rank], self.second[rank]
            follow = after[at]
            there = alive[at] & (symbols[at] == first) & (follow >= 0) & (symbols[follow] == second)
            at, follow = at[there], follow[there]
            if first == second and len(at) > 1:
                at = _every_other(at, follow)
                follow = after[at]
            if not len(at):
                continue
            symbols[at] = self.result[rank]
            alive[follow] = False
            beyond = after[follow]
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            previous = before[at]
            changed = np.concatenate([at[beyond >= 0], previous[previous >= 0]])
            if len(changed):
                post(np.unique(changed) if len(changed) > 1 else changed)
        return symbols, alive

    def encode(self, texts: list[bytes | None]) -> list[tuple[bytes, bytes]]:
        """Each text's ids as little-endian unsigned 32-bit integers, and its tokens joined by
        spaces, which is the decoded text of a tokenizer without a decoder (if this one decodes)."""
        new = set()
        for text in texts:
            new.update(set((text or b"").split()).difference(self.words))
        self.learn(list(new))
        out = []
        for text in texts:
            found = [self.words[word] for word in (text or b"").split()]
            out.append((b"".join([ids for ids, _ in found]),
                        b" ".join([tokens for _, tokens in found if tokens])))
        if len(self.words) > CACHED_WORDS:  # frequent words were met early; these may go
            for word in new:
                del self.words[word]
        return out


def _every_other(at: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a run of equal symbols, the first, third and so on."""
    order = np.argsort(at)
    at, follow = at[order], follow[order]
    starts = np.append(True, at[1:] != follow[:-1])
    run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run) % 2 == 0]


_encoders: dict[tuple[str, bool], PairIndexEncoder] = {}


def _encoder(definition: str, decodes: bool) -> PairIndexEncoder:
    """The worker's encoder for this definition, until ``_encoders`` is cleared."""
    key = hashlib.sha256(definition.encode()).hexdigest(), decodes
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PairIndexEncoder(definition, decodes)
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to documents, keeping all rows and other columns; an
    existing column of that name is replaced. Null and blank texts get an empty array."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    kept = docs.drop("token_ids")
    names, text_at = [*kept.columns, "token_ids"], kept.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary())
            for start, end in cuts(texts, ROW_SLICE_BYTES):
                coded = _encoder(shared.value, False).encode(texts.slice(start, end - start).to_pylist())
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in coded)])
                flat = np.frombuffer(b"".join([ids for ids, _ in coded]), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns,
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], names=names)
        _encoders.clear()  # a worker lives on through other stages, which need the memory

    schema = StructType([*kept.schema, StructField("token_ids", ArrayType(IntegerType()))])
    return kept.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text and return ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text
    in UTF-8), both in lower-case hex. Null and blank texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def digest(columns):
        ids, texts = columns
        coded = _encoder(shared.value, True).encode(texts)
        return (ids, [len(x) // 4 for x, _ in coded],
                [hashlib.sha256(x).hexdigest() for x, _ in coded],
                [hashlib.sha256(x).hexdigest() for _, x in coded])

    return map_slices(docs.select("doc_id", F.col("text").cast("binary")), digest,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                      1, SLICE_BYTES)
