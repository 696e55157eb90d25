"""Mined negatives against scoring every pair, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quire.llm import hard_negatives

SCHEMA = "label int, vec_id long, embedding array<float>, ids string"


def plain_negatives(rows: list[tuple], every: int, k: int, least: int) -> set[tuple]:
    found = set()
    whole = {i: (label, np.floor(256 * np.array(vector, dtype=np.float32).astype(float)).astype(int))
             for label, i, vector in rows}
    for own, (label, anchor) in whole.items():
        if own % every:
            continue
        scored = sorted((-int(vector @ anchor), i) for i, (_, vector) in whole.items()
                        if i != own and len(vector) == len(anchor))
        for high, positive in [x for x in scored if whole[x[1]][0] == label][:k]:
            near = [(i, -s) for s, i in scored
                    if whole[i][0] != label and least * -high <= 100 * -s <= 100 * -high][:k]
            found |= {(own, positive, rank, i, -high, score) for rank, (i, score) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block_rows, chunk_rows", [(8192, 1024), (40, 7)])
def test_negatives_equal_plain_search(spark, monkeypatch, block_rows, chunk_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 8))
    rows = [(int(rng.integers(3)), i, (centres[i % 5] + rng.normal(size=8) / 3).tolist()) for i in range(300)]
    rows += [(i % 2, 300 + i, [0.5] * 8) for i in range(30)]  # many equal vectors
    rows += [(0, 400, [0.0] * 8), (1, 405, [1.0, 2.0]), (2, 410, [1.0, 1.9]), (1, 412, [2.0, 1.0]), (1, 415, [])]
    odd = [(None, 420, [1.0] * 8), (1, None, [1.0] * 8), (1, 425, None), (1, 430, [None] + [1.0] * 7),
           (1, 435, [float("nan")] * 8), (1, 440, [float("inf")] * 8)]
    table = spark.createDataFrame([(*row, "") for row in rows + odd + rows[:50]], SCHEMA).repartition(5)
    found = hard_negatives.mine_negatives(table, anchor_every=5, positives=3, negatives=3).collect()
    wanted = plain_negatives(rows, 5, 3, 80)
    assert len(wanted) > 100
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_empty_table(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), 5).collect() == []


def test_search_leaves_rows_unread_where_lists_decide():
    rng = np.random.default_rng(0)
    vectors = rng.random((5000, 3)) ** 4
    order = np.argsort(vectors, axis=0)
    anchor = np.array([1.0, 0.1, -0.1])
    places, scores = hard_negatives.threshold_search(
        vectors, order, anchor, np.ones(5000, dtype=bool), [(-np.inf, np.inf)], 5)
    assert len(places) < 2500
    assert sorted(scores)[-5:] == pytest.approx(sorted(vectors @ anchor)[-5:])
