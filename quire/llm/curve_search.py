"""Nearest vectors by inner product over shifted Hilbert curves.

Several random projections of the vectors, each shifted, are put in the order of a Hilbert
curve. Spark range-partitions each order, and every query meets the vectors in a window around
its own place; its best finds over all curves are merged and ranked again on the original
vectors.

The windows alone find most neighbours only where the vectors lie in clusters. So the first
curve also cuts the table into compact blocks, and a query visits every block that could hold a
vector better than its worst find so far: the inner product with any vector of a block is at
most that with the block's centre plus the query's length times the block's radius. This makes
the answers exact on any data.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Projected dimensions of a curve and bits of each; their product fits a signed long.
CURVE_DIMENSIONS, CURVE_BITS = 6, 10
BLOCK_ROWS, CHUNK_ROWS = 4096, 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative cell numbers below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of the coarser cells
        low = bit - 1
        for axis in range(len(x)):
            flip = (x[axis] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn, bit = np.zeros(x.shape[1], dtype=np.int64), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = (keys << 1) | ((x[axis] >> level) & 1)
    return keys


def top_matches(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                k: int, worst: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` best rows of each query but itself, ties to the smaller id, without those below
    the query's ``worst`` find so far. Scores are summed the same way for every pair, so equal
    vectors score the same."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    found = []
    for i, scores in enumerate(rough):
        size = min(k, len(scores))
        least = np.partition(scores, len(scores) - size)[len(scores) - size]
        near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf))
        exact = (rows[near] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        if worst is not None:
            best = best[exact[best] >= worst[i]]
        found.append((np.full(len(best), query_ids[i]), ids[near][best], exact[best]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [[]] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest(vectors: DataFrame, query_every: int, k: int = 20, curves: int = 4, window: int = 256,
            complete: bool = True, seed: int = 11) -> DataFrame:
    """The ``k`` vectors of largest inner product for every row whose ``vec_id`` is divisible by
    ``query_every``, among all rows but itself.

    Needs ``vec_id`` and ``embedding`` (numbers). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer ranks if there are fewer candidates. Rows take no part whose
    id or vector is null, or whose vector is zero or holds a null or a non-finite number. Vectors
    of different lengths have no inner product, so each is compared with those of its own length.
    Rows that repeat a vec_id are candidates each, but never for queries of that id. With
    ``complete=False`` only the windows are searched.
    """
    valid = _valid(vectors)
    queries = F.count_if(F.col("vec_id") % query_every == 0)
    lengths = (valid.groupBy(F.size("vector").alias("length"))
               .agg(F.count("*").alias("rows"), queries.alias("queries"))
               .where("rows > 1 and queries > 0").collect())
    found = []
    for length in sorted(row["length"] for row in lengths):
        keyed = cut_lineage(_keyed(valid.where(F.size("vector") == length), length, curves, seed))
        near = _in_windows(keyed, query_every, k, window)
        if complete:
            near = _in_blocks(keyed, cut_lineage(_best(near, k)), query_every, k)
        found.append(_best(near, k))
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    # An id stored with vectors of several lengths is still one query.
    return found[0] if len(found) == 1 else _best(reduce(DataFrame.union, found).drop("rank"), k)


def _valid(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", vector.alias("vector")).where("vec_id is not null")
            .where(usable & F.exists("vector", lambda x: x != 0)))


def _keyed(valid: DataFrame, dimensions: int, curves: int, seed: int) -> DataFrame:
    """``vec_id``, the ``packed`` vector and its place on each curve."""
    rng = np.random.default_rng(seed)
    axes = [np.linalg.qr(rng.normal(size=(dimensions, min(dimensions, CURVE_DIMENSIONS))))[0]
            for _ in range(curves)]
    shifts = rng.random((curves, 1, axes[0].shape[1]))

    def place(batches):
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            lengths = np.sqrt(np.square(rows).sum(axis=1, keepdims=True))
            keys = []
            for axis, shift in zip(axes, shifts, strict=True):
                # Directions spread over about 1/sqrt(dimensions); half the range is for shifts.
                spread = (rows / lengths) @ axis * np.sqrt(dimensions) / 8
                cells = np.clip((spread + 0.5 + shift) / 2, 0, 1 - 1e-9) * (1 << CURVE_BITS)
                keys.append(hilbert_keys(cells, CURVE_BITS))
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed, pa.array(list(np.stack(keys, axis=1)),
                                                   pa.list_(pa.int64()))],
                names=["vec_id", "packed", "keys"])

    return valid.mapInArrow(place, "vec_id long, packed binary, keys array<long>")


def _rows(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _in_windows(keyed: DataFrame, query_every: int, k: int, window: int) -> DataFrame:
    """Each query's best among the ``window`` vectors before and after it on each curve. Each
    partition of a curve's order is read in steps that carry the last rows along."""
    ordered = (keyed.select("vec_id", "packed", F.posexplode("keys").alias("curve", "key"))
               .repartitionByRange("curve", "key", "vec_id")
               .sortWithinPartitions("curve", "key", "vec_id").select("vec_id", "packed"))

    def search(ids, rows, start, stop):
        for at in range(start, stop):
            if ids[at] % query_every == 0:
                near = slice(max(0, at - window), at + window + 1)
                yield pa.RecordBatch.from_pandas(
                    top_matches(rows[at:at + 1], ids[at:at + 1], rows[near], ids[near], k),
                    schema=schema, preserve_index=False)

    def read(batches):
        ids, rows, done = np.empty(0, np.int64), None, 0
        for batch in batches:
            fresh = _rows(batch.column(1).to_pylist())
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            rows = fresh if rows is None else np.concatenate([rows, fresh])
            ready = max(done, len(ids) - window)
            yield from search(ids, rows, done, ready)
            drop = max(0, ready - window)
            ids, rows, done = ids[drop:], rows[drop:], ready - drop
        if rows is not None:
            yield from search(ids, rows, done, len(ids))

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    return ordered.mapInArrow(read, "query_id long, vec_id long, score double")


def _in_blocks(keyed: DataFrame, seeds: DataFrame, query_every: int, k: int) -> DataFrame:
    """Search the blocks that could hold a vector as good as a query's worst find so far. What is
    as good as that, the finds so far included, comes back."""
    total = keyed.count()
    count = -(-total // BLOCK_ROWS)
    blocks = cut_lineage(keyed.select("vec_id", "packed", F.col("keys")[0].alias("key"))
                         .repartitionByRange(count, "key", "vec_id")
                         .select("vec_id", "packed", F.spark_partition_id().alias("block")))

    def outline(group: pd.DataFrame) -> pd.DataFrame:
        rows = _rows(group["packed"].tolist())
        centre = rows.mean(axis=0)
        radius = float(np.sqrt(np.square(rows - centre).sum(axis=1).max()))
        return pd.DataFrame({"block": group["block"].iloc[:1], "centre": [centre.tobytes()],
                             "radius": [radius]})

    outlines = cut_lineage(blocks.groupBy("block").applyInPandas(
        outline, "block int, centre binary, radius double"))
    worst = (seeds.groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
             .selectExpr("query_id as vec_id", f"if(n < {k}, double('-infinity'), worst) as worst"))
    chunks = max(1, total // query_every // CHUNK_ROWS)
    queries = (keyed.where(F.col("vec_id") % query_every == 0).select("vec_id", "packed").distinct()
               .join(worst, "vec_id", "left")
               .withColumn("chunk", F.expr(f"int(pmod(xxhash64(vec_id), {chunks}))")))
    # A chunk of queries meets the outlines of all blocks first, and then whole blocks.
    numbers = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    visits = (outlines.withColumn("chunk", numbers)
              .groupBy("chunk").cogroup(queries.groupBy("chunk"))
              .applyInPandas(_visits, "chunk int, block int, vec_id long, packed binary, worst double"))
    visits = cut_lineage(visits)
    needed = visits.select(F.col("chunk").alias("visitor"), F.col("block").alias("visited")).distinct()

    def search(key, queries_here: pd.DataFrame, rows_here: pd.DataFrame) -> pd.DataFrame:
        if not len(queries_here) or not len(rows_here):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return top_matches(_rows(queries_here["packed"].tolist()), queries_here["vec_id"].to_numpy(),
                           _rows(rows_here["packed"].tolist()), rows_here["vec_id"].to_numpy(), k,
                           queries_here["worst"].to_numpy())

    return (visits.groupBy("chunk", "block")
            .cogroup(blocks.join(needed, F.col("block") == F.col("visited"))
                     .select("visitor", "visited", "vec_id", "packed").groupBy("visitor", "visited"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))


def _visits(outlines: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Which blocks each query of a chunk has to visit."""
    if not len(outlines) or not len(queries):
        return pd.DataFrame({"chunk": [], "block": [], "vec_id": [], "packed": [], "worst": []})
    rows, centres = _rows(queries["packed"].tolist()), _rows(outlines["centre"].tolist())
    lengths = np.sqrt(np.square(rows).sum(axis=1))
    most = rows @ centres.T + lengths[:, None] * outlines["radius"].to_numpy()[None, :]
    worst = queries["worst"].fillna(-np.inf).to_numpy()
    query, block = np.nonzero(most * (1 + 1e-9) + 1e-9 >= worst[:, None])
    return pd.DataFrame({"chunk": queries["chunk"].to_numpy()[query],
                         "block": outlines["block"].to_numpy()[block],
                         "vec_id": queries["vec_id"].to_numpy()[query],
                         "packed": queries["packed"].to_numpy()[query], "worst": worst[query]})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
