"""The prefix trie of many conversations: what they share from their first turn on.

A node is a distinct sequence of first turns. Conversations are range-partitioned by the digests
of their turns, so each task holds a stretch of the sorted whole and finds the nodes in it from
a matrix of turn numbers. Only nodes that reach over the edge of a stretch are put together by
a grouping afterwards. All figures of a node are sums over its conversations, so its parts add
up, however many tasks a common beginning spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Turns compared at a time; rows are padded to a multiple of this, not to the longest.
COLUMNS = 16
DIGEST = 16

PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, node binary, parent binary, part long, ends array<long>")
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the conversations that end at each.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``, one row a turn; other
    columns are ignored. Turns are ordered by ``turn``, nulls first; equal ones in an order that
    depends only on role and text. A null role or text counts as empty, rows without ``conv_id``
    take no part, and repeated rows are turns each. ``conversations`` may name more ``conv_id``
    values, whose conversations have no turns.

    A node is named by ``conv_id``, the smallest conversation that starts with it, and ``depth``,
    its number of turns; the root has depth 0. Returned are, first, ``parent_conv_id`` (of the
    node one turn shorter; null for the root), ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` (nodes without children from it down) and ``saved_tokens`` (bytes of text that
    storing each node from it down once saves); second, the ``members`` that end at a node, in
    ``part`` s of ascending ids. A conversation's digests, 20 bytes a turn, have to fit a row.
    """
    rows = cut_lineage(_paths(turns, conversations).repartitionByRange("path", "conv_id"))
    shared = _shared_with_neighbours(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            shard = table.column("shard")[0].as_py()
            yield _nodes(table.to_batches()[0], shard, *shared[shard])

    parts = cut_lineage(rows.withColumn("shard", F.spark_partition_id()).mapInArrow(run, PARTS))
    whole = parts.where("node is null")
    joined = cut_lineage(parts.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), *[F.sum(name).alias(name) for name in FIGURES]))
    names = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES]
    below = whole.where("parent is not null").select("conv_id", "depth", "parent", *FIGURES)
    nodes = (whole.where("parent is null").select(*columns)
             .unionByName(below.unionByName(joined.drop("node")).where("parent is not null")
                          .join(names, "parent").select(*columns))
             .unionByName(joined.where("parent is null")
                          .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)))
    ending = parts.where(F.size("ends") > 0)
    members = ["conv_id", "depth", "part", F.col("ends").alias("members")]
    ends = ending.where("node is null").select(*members).unionByName(
        ending.where("node is not null").drop("conv_id")
        .join(joined.select("node", "conv_id"), "node").select(*members))
    return nodes, ends


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with ``ends_sha256``: the SHA-256 in lower-case hex of the
    ids that end at the node, ascending and joined by commas. Ids are hashed as they stream in,
    so a node at which most conversations end needs no more memory than any other."""
    nodes, ends = prefix_trie(turns, conversations)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            columns = [column.to_pylist() for column in batch.columns[:2]]
            for row, *key in zip(range(batch.num_rows), *columns, strict=True):
                if key != name:
                    if state:
                        done.append((*name, state.hexdigest()))
                    name, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, batch.column(3)[row].as_py())).encode())
            yield _digests(done)
        if state:
            yield _digests([(*name, state.hexdigest())])

    digests = (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
               .select("conv_id", "depth", "part", "members")
               .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))
    none = hashlib.sha256().hexdigest()
    return (nodes.join(digests, ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in
         zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
        names=["conv_id", "depth", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the digests of its turns in a row (``path``) and their text ``sizes``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    entry = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    held = (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("entry")).alias("held")))
    return held.select("conv_id", F.unhex(F.array_join("held.digest", "")).alias("path"),
                       F.col("held.size").alias("sizes"))


def _shared_with_neighbours(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Per partition, how many turns its first conversation shares with the one before it and its
    last with the one after it; -1 where there is none. One row a partition."""
    place = Window.orderBy("shard")
    edges = (rows.groupBy(F.spark_partition_id().alias("shard"))
             .agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", "first", "last", F.lag("last").over(place).alias("before"),
                     F.lead("first").over(place).alias("after")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, first, last, before, after = (column.to_pylist() for column in batch.columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int64()), pa.array(map(_shared, before, first), pa.int64()),
                 pa.array(map(_shared, last, after), pa.int64())], names=["shard", "before", "after"])

    found = edges.mapInArrow(compare, "shard long, before long, after long").collect()
    return {row["shard"]: (row["before"], row["after"]) for row in found}


def _shared(one: bytes | None, other: bytes | None) -> int:
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // DIGEST * DIGEST
    one, other = (np.frombuffer(path[:size], np.uint8).reshape(-1, DIGEST) for path in (one, other))
    differ = np.flatnonzero((one != other).any(axis=1))
    return int(differ[0]) if len(differ) else size // DIGEST


def _turn_numbers(digests: bytes) -> np.ndarray:
    """A number from 1 for each digest, in the order of the digests."""
    high, low = np.frombuffer(digests, ">u8").reshape(-1, 2).astype(np.uint64).T
    order = np.lexsort((low, high))
    fresh = (np.diff(high[order], prepend=0) != 0) | (np.diff(low[order], prepend=0) != 0)
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.cumsum(fresh) + 1
    return numbers


def sort_by_turns(numbers: np.ndarray, begins: np.ndarray, lengths: np.ndarray,
                  ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by their turns, then id, and how many first turns each place
    shares with the place before. ``numbers`` holds the turns of all, each from its ``begins`` on.

    A few columns of turns are compared at a time. Those that go on are then sorted again within
    the places of their group, which have all earlier turns in common.
    """
    order, common = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    places, group, offset = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64), 0
    numbers = np.append(numbers, 0)
    while len(places):
        rows = order[places]
        depths = offset + np.arange(COLUMNS)
        at = np.where(depths < lengths[rows, None], begins[rows, None] + depths, len(numbers) - 1)
        matrix, longer = numbers[at], lengths[rows] > offset + COLUMNS
        sort = np.lexsort((ids[rows], longer, *matrix.T[::-1], group))
        rows, matrix, longer, group = rows[sort], matrix[sort], longer[sort], group[sort]
        order[places] = rows
        changes = np.ones((len(rows), COLUMNS + 1), dtype=bool)
        changes[1:, 0] = group[1:] != group[:-1]
        changes[1:, 1:] = matrix[1:] != matrix[:-1]
        changes = np.logical_or.accumulate(changes, axis=1)
        common[places] += (~changes[:, 1:] & (matrix > 0)).sum(axis=1)
        group = np.cumsum(changes[:, -1])[longer]
        places, offset = places[longer], offset + COLUMNS
    return order, common


def _nodes(rows: pa.RecordBatch, shard: int, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one stretch of sorted conversations. Those that reach into a neighbour's
    carry their digest as ``node``; children of such nodes name them as ``parent``."""
    ids, paths = rows.column(0).to_numpy(), rows.column(1).to_pylist()
    sizes = np.append(0, np.cumsum(rows.column(2).flatten().to_numpy().astype(np.int64)))
    lengths = np.array([len(path) // DIGEST for path in paths], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    order, common = sort_by_turns(_turn_numbers(b"".join(paths)), begins, lengths, ids)
    common[0] = before
    following = np.append(common[1:], after)
    ids, lengths, begins = ids[order], lengths[order], begins[order]

    # One cell for each conversation and each node it starts with, all cells of a depth together.
    first_cell = np.cumsum(lengths + 1) - lengths - 1
    holder = np.repeat(np.arange(len(ids)), lengths + 1)
    by_depth = np.argsort(np.arange(len(holder)) - first_cell[holder], kind="stable")
    place = np.empty_like(by_depth)
    place[by_depth] = np.arange(len(by_depth))
    holder = holder[by_depth]
    level = by_depth - first_cell[holder]
    start = (common[holder] < level) | (holder == 0)
    starts = np.flatnonzero(start)

    shared = np.maximum(common[holder], 0)
    saved = np.where(shared >= level, sizes[begins[holder] + shared]
                     - sizes[begins[holder] + np.maximum(level - 1, 0)], 0)
    ending = lengths[holder] == level
    *figures, n_ending = [np.add.reduceat(values.astype(np.int64), starts) for values in (
        np.ones(len(holder)), (common[holder] <= level) & (lengths[holder] > level),
        following[holder] < lengths[holder], saved, ending)]
    smallest = np.minimum.reduceat(ids[holder], starts)

    row, depth = holder[starts], level[starts]
    last_row = holder[np.append(starts[1:], len(holder)) - 1]
    names = np.full(len(starts), None, dtype=object)
    for reaches, path in (((row == 0) & (depth <= before), paths[order[0]]),
                          ((last_row == len(ids) - 1) & (depth <= after), paths[order[-1]])):
        for node, name in zip(np.flatnonzero(reaches).tolist(), _prefix_names(path), strict=False):
            names[node] = name
    above = (np.cumsum(start) - 1)[place[np.maximum(first_cell[row] + depth - 1, 0)]]
    parent = np.where(depth > 0, names[above], None)
    unknown = (depth == 0) | np.array([name is not None for name in parent], dtype=bool)
    ends = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_ending)), pa.int32()),
                                    pa.array(ids[holder[ending]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(smallest), pa.array(depth), pa.array(smallest[above], mask=unknown),
         *map(pa.array, figures), pa.array(names, pa.binary()), pa.array(parent, pa.binary()),
         pa.array(np.full(len(starts), shard, dtype=np.int64)), ends],
        names=[field.split()[0] for field in PARTS.split(", ")])


def _prefix_names(path: bytes) -> Iterator[bytes]:
    """A digest of the path's first turns for each depth, from the root on."""
    state = hashlib.md5()
    yield state.digest()
    for start in range(0, len(path), DIGEST):
        state.update(path[start:start + DIGEST])
        yield state.digest()
