"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's score with a row is the inner product of their integer vectors. Each block of rows
is sorted once by every dimension. For an anchor the lists are read from the end that its sign
prefers, and every row met is scored in full. Once the best score that an unread row could
still have is below all that is wanted, the rest of the block is left unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Rows that are sorted together, anchors that search them together, and first reading depth.
BLOCK_ROWS, CHUNK_ROWS, FIRST_DEPTH = 8192, 1024, 16
#: Larger integer components count as this, so that sums of their products stay within a long.
LARGEST = 1 << 26

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def mine_negatives(vectors: DataFrame, anchor_every: int, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as a positive, for every anchor.

    Needs ``vec_id`` (integer), ``embedding`` (numbers) and ``label``. Components count as
    ``floor(scale * x)``. Anchors are rows whose ``vec_id`` is divisible by ``anchor_every``; their
    positives are the ``positives`` best other rows of the same label. For each positive, the best
    ``negatives`` rows of other labels are returned that score at most as high as it, and at least
    ``least_percent`` of that: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller ``vec_id``; where there are
    fewer rows, all are returned.

    Rows take no part whose id, label or vector is null or whose vector holds a null or a
    non-finite number. Of rows that repeat a ``vec_id`` one counts, the one with the least vector.
    Vectors of different lengths are never compared.
    """
    rows = cut_lineage(_integer_rows(vectors, scale))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    chunks = max(1, -(-anchors.count() // CHUNK_ROWS))

    alone = anchors.withColumns({name: F.lit(None).cast("array<long>") for name in ("ids", "scores")})
    near = _best(_search(alone, rows, blocks, chunks, positives, least_percent), ["anchor_id"], positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("near"))
    wanted = cut_lineage(anchors.join(wanted, "vec_id").select(
        "*", F.col("near.vec_id").alias("ids"), F.col("near.score").alias("scores")).drop("near"))
    found = _best(_search(wanted, rows, blocks, chunks, negatives, least_percent),
                  ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))


def _integer_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and the ``packed`` integers of every row that takes part."""
    valid = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            flat = np.clip(np.floor(column.flatten().to_numpy() * scale), -LARGEST, LARGEST)
            ends = np.cumsum(column.value_lengths().to_numpy())[:-1]
            packed = [part.tobytes() for part in np.split(flat.astype(np.int32), ends)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(packed[:batch.num_rows], pa.binary())],
                names=["vec_id", "label", "packed"])

    label = vectors.schema["label"].dataType.simpleString()
    packed = valid.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector").mapInArrow(
        pack, f"vec_id long, label {label}, packed binary")
    one = F.min(F.struct(F.length("packed").alias("size"), "packed", "label")).alias("row")
    return packed.groupBy("vec_id").agg(one).select("vec_id", "row.*")


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, chunks: int, k: int,
            least_percent: int) -> DataFrame:
    """What each anchor finds in every block. A pair of a chunk and a block is a group."""
    def every(count: int, name: str) -> dict:
        return {name: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))}

    def part(count: int, name: str) -> dict:
        return {name: F.expr(f"int(pmod(xxhash64(vec_id), {count}))")}

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = _in_block(left, right, k, least_percent) if len(left) and len(right) else []
        names = [field.split()[0] for field in FOUND.split(", ")]
        columns = [np.concatenate(part) for part in zip(*found, strict=True)] or [[]] * len(names)
        return pd.DataFrame(dict(zip(names, columns, strict=True)), dtype=np.int64)

    key = ["size", "chunk", "block"]
    asking = anchors.withColumns(part(chunks, "chunk")).withColumns(every(blocks, "block"))
    asking = asking.toDF(*[f"anchor_{name}" for name in asking.columns])  # told apart from the rows
    return (asking.groupBy(*[f"anchor_{name}" for name in key])
            .cogroup(rows.withColumns(part(blocks, "block")).withColumns(every(chunks, "chunk"))
                     .groupBy(*key))
            .applyInPandas(search, FOUND))


def _in_block(anchors: pd.DataFrame, rows: pd.DataFrame, k: int,
              least_percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per anchor and positive the ``k`` best rows of other labels; for anchors without positives
    the best of their own label."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    queries, vectors = _unpack(anchors["anchor_packed"]), _unpack(rows["packed"])
    if float(np.abs(queries).max(initial=0)) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)  # exact, and faster
    order = np.argsort(vectors, axis=0, kind="stable")
    for anchor, own, label, near, scores in zip(
            queries, *(anchors[f"anchor_{name}"] for name in ("vec_id", "label", "ids", "scores")),
            strict=True):
        if near is None:
            usable, windows = (labels == label) & (ids != own), [(own, 0, -np.inf, np.inf)]
        else:
            usable = labels != label
            windows = [(i, high, -(-least_percent * int(high) // 100), high)
                       for i, high in zip(near, scores, strict=True)]
        places, found = threshold_search(vectors, order, anchor, usable,
                                         [window[2:] for window in windows], k)
        for positive, score, low, high in windows:
            inside = (found >= low) & (found <= high)
            at, values = places[inside], found[inside]
            best = np.lexsort((ids[at], -values))[:k]
            yield (np.full(len(best), own), np.full(len(best), positive), np.full(len(best), score),
                   ids[at[best]], values[best].astype(np.int64))


def _unpack(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int32).reshape(len(packed), -1).astype(np.int64)


def threshold_search(vectors: np.ndarray, order: np.ndarray, anchor: np.ndarray, usable: np.ndarray,
                     windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of usable rows, the ``k`` best of each window of scores among them with
    all ties. ``order`` holds the places of the rows sorted by each dimension."""
    size, depth = len(vectors), 0
    rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    unread, places, scores = usable.copy(), [], []
    while depth < size:
        until = min(size, max(FIRST_DEPTH, 2 * depth))
        met = np.zeros(size, dtype=bool)
        met[order[size - until:size - depth, rising]] = True
        met[order[depth:until, falling]] = True
        if not len(rising) + len(falling):  # every row scores 0
            met[:], until = True, size
        fresh = np.flatnonzero(met & unread)
        unread[fresh] = False
        places.append(fresh)
        scores.append(vectors[fresh] @ anchor)
        bound = (vectors[order[size - until, rising], rising] @ anchor[rising]
                 + vectors[order[until - 1, falling], falling] @ anchor[falling])
        found = np.concatenate(scores)
        if all(bound < _worst_wanted(found, low, high, k) for low, high in windows):
            break
        depth = until
    return np.concatenate(places), np.concatenate(scores)


def _worst_wanted(scores: np.ndarray, low: float, high: float, k: int) -> float:
    """The k-th best score of a window, or its lower end while it holds fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low


def _best(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
