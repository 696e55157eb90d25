"""Near-duplicate documents by word shingles.

Every document gets a MinHash signature and is posted under its (coordinate, value) pairs.
Two documents above the wanted similarity agree on at least ``t`` of ``K`` coordinates, so
they meet under one of the ``K - t + 1`` rarest pairs of each of them; the other posting
lists are skipped. Pairs that meet are kept when their signatures agree often enough and
are then confirmed on the full shingle sets.

Short posting lists are written out as pairs. In a long list, documents whose signatures
agree often enough form families; a frequent phrase alone joins none. A family is compared
block against block, each task returning no more links than it needs to hold the linked
documents together. So neither the size of a group of copies nor a frequent phrase
multiplies the rows that are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrow import map_slices
from quire.operators.components import connected_components
from quire.llm.shingles import MinHasher, least_matches, shingle_set
from quire.session import cut_lineage

#: Posting lists with more documents are handled as families.
SHORT_LIST = 16
#: Shingles and documents in one block of a family, about.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 1_000
#: Signatures in one block of a long list, about.
BLOCK_SIGNATURES = 4_000


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    coordinates: int = 32) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their sets of
    ``width``-word shingles.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links,
    itself included) and ``kept`` (it is that document). A null, empty or blank text has no
    shingles and is linked with nothing. Repeated rows are copies of each other. A null
    doc_id takes part as a copy but never names a group; without a named partner its
    component is null and the row is kept.
    """
    sketches = cut_lineage(_sketches(docs, width, coordinates))
    nodes = cut_lineage(sketches.where("n_shingles > 0 and doc_id is not null")
                        .groupBy("set_id").agg(F.min("doc_id").alias("node"),
                                               F.max("n_shingles").alias("n_shingles"),
                                               F.first("signature").alias("signature")))
    matches = least_matches(coordinates, percent / 100)
    postings = cut_lineage(_rare_postings(nodes, coordinates, coordinates - matches + 1))
    pairs = cut_lineage(_matching_pairs(postings, nodes, matches))
    families = cut_lineage(_families(postings, nodes, matches))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(
        families.select("node")).distinct()
    sets = cut_lineage(_full_sets(docs, nodes.join(wanted, "node", "left_semi"), width))
    links = _confirmed(pairs, sets, percent).union(_family_links(families, sets, percent))
    groups = connected_components(links)
    named = (nodes.join(groups, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(named, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _sketches(docs: DataFrame, width: int, coordinates: int) -> DataFrame:
    hasher = MinHasher(coordinates)

    def sketch(columns):
        ids, texts = columns
        sizes, digests, signatures = [], [], []
        for text in texts:
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=12).digest())
            signatures.append(hasher(shingles).view(np.int32) if len(shingles) else None)
        return ids, sizes, digests, signatures

    return map_slices(docs.select("doc_id", F.col("text").cast("binary")), sketch,
                      "doc_id long, n_shingles long, set_id binary, signature array<int>", 1)


def _rare_postings(nodes: DataFrame, coordinates: int, prefix: int) -> DataFrame:
    """The (coordinate, value) pairs of each document that others share and that are among
    its ``prefix`` rarest, with the number of documents under each."""
    posted = nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    shared = (posted.groupBy("coordinate", "value").agg(F.count("*").alias("listed"))
              .where("listed > 1"))
    ranked = (posted.join(shared, ["coordinate", "value"]).groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("listed", "coordinate", "value")))
                   .alias("lists")))
    room = F.greatest(F.lit(0), F.lit(prefix - coordinates) + F.size("lists"))
    return ranked.select("node", F.explode(F.slice("lists", F.lit(1), room)).alias("list")
                         ).select("node", "list.*")


def _matching_pairs(postings: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """Pairs that meet in a short list and whose signatures agree often enough."""
    members = (postings.where(F.col("listed") <= SHORT_LIST).groupBy("coordinate", "value")
               .agg(F.array_sort(F.collect_set("node")).alias("members"))
               .where(F.size("members") > 1))
    met = (members.select("members", F.posexplode("members").alias("place", "a"))
           .select("a", F.explode(F.expr("slice(members, place + 2, size(members))")).alias("b"))
           .distinct())
    left = nodes.select(F.col("node").alias("a"), F.col("signature").alias("left"))
    right = nodes.select(F.col("node").alias("b"), F.col("signature").alias("right"))
    agreeing = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda x: x))
    return met.join(left, "a").join(right, "b").where(agreeing >= matches).select("a", "b")


def _families(postings: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """Documents that meet in long lists and whose signatures agree often enough, directly or
    through others."""
    blocks = F.ceil(F.col("listed") / BLOCK_SIGNATURES).cast("int")
    met = _block_pairs(postings.where(F.col("listed") > SHORT_LIST).withColumn("blocks", blocks)
                       .join(nodes.select("node", "signature"), "node"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        links = agreeing_links(group["node"].to_numpy(), np.stack(group["signature"]), matches)
        return pd.DataFrame(links, columns=["a", "b"])

    return connected_components(met.select("coordinate", "value", "low", "high", "node", "signature")
                                .groupBy("coordinate", "value", "low", "high")
                                .applyInPandas(link, "a long, b long"))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal each ``node`` to one of its group's ``blocks`` and repeat it for every pair (``low``,
    ``high``) of blocks that its own is part of."""
    block = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.withColumn("block", block).withColumn("other", other)
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each wanted document, read from its text again."""
    texts = (docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary"))
             .join(nodes.select("node", "set_id"), "node"))

    def read(columns):
        rows = []
        for node, text, set_id in zip(*columns, strict=True):
            packed = shingle_set(text, width).tobytes()
            if hashlib.blake2b(packed, digest_size=12).digest() == set_id:
                rows.append((node, len(packed) // 8, packed))
        return zip(*rows, strict=True) if rows else ([], [], [])

    return map_slices(texts, read, "node long, n_shingles long, shingles binary", 1)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
              .select("a", "b", "left", "right"))

    def confirm(columns):
        rows = []
        for a, b, left, right in zip(*columns, strict=True):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= percent * (len(left) + len(right) - common):
                rows.append((a, b))
        return zip(*rows, strict=True) if rows else ([], [])

    return map_slices(joined, confirm, "a long, b long", 2)


def _family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that hold the similar documents of each family together. A family is cut into
    blocks of bounded size, and every pair of blocks is one group."""
    members = families.withColumnRenamed("component", "family").join(sets, "node")
    # Few families need more than one block, so their sizes go to every task.
    large = members.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS))
        .cast("int").alias("blocks")).where("blocks > 1")
    grouped = _block_pairs(members.join(F.broadcast(large), "family", "left")
                           .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                           ).select("family", "low", "high", "node", "shingles")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets_here = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        return pd.DataFrame(spanning_links(group["node"].to_numpy(), sets_here, percent),
                            columns=["a", "b"])

    return grouped.groupBy("family", "low", "high").applyInPandas(link, "a long, b long")


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Links between similar sets, just enough to connect all that links connect."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    ends = np.cumsum(sizes)
    values, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    marked = np.zeros(len(values), dtype=bool)
    left = {"owner": owner, "shingles": shingles, "sets": len(sets)}

    def similar(here: int, waiting: np.ndarray) -> np.ndarray:
        if 2 * len(waiting) < left["sets"]:  # most are linked by now: read past their shingles
            stays = np.isin(left["owner"], waiting)
            left.update(owner=left["owner"][stays], shingles=left["shingles"][stays], sets=len(waiting))
        own = shingles[ends[here] - sizes[here]:ends[here]]
        marked[own] = True
        common = np.bincount(left["owner"][marked[left["shingles"]]], minlength=len(sets))[waiting]
        marked[own] = False
        return 100 * common >= percent * (sizes[here] + sizes[waiting] - common)

    return _spanning(nodes, similar)


def agreeing_links(nodes: np.ndarray, signatures: np.ndarray, matches: int) -> np.ndarray:
    """Links between signatures that agree on ``matches`` coordinates, just enough to connect all
    that links connect."""
    return _spanning(nodes, lambda here, waiting: np.count_nonzero(
        signatures[waiting] == signatures[here], axis=1) >= matches)


def _spanning(nodes: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Follow links from place to place. ``similar`` says which of the places not reached yet are
    linked with one; a place once reached is never looked for again."""
    waiting, reached, links = np.arange(len(nodes)), [], [np.empty((0, 2), dtype=np.int64)]
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        here = reached.pop()
        near = similar(here, waiting)
        found, waiting = waiting[near], waiting[~near]
        reached += found.tolist()
        links.append(np.column_stack([np.full(len(found), nodes[here]), nodes[found]]))
    return np.concatenate(links)
