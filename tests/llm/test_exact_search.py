"""The search for greatest inner products against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelflow.llm.exact_search import top_inner_products


def every_pair(rows, queries, k, scale=1024):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = {(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows if usable(v)}
    out = set()
    for q, v in queries:
        if usable(v):
            asked = [math.floor(scale * x) for x in v]
            best = sorted((-sum(a * b for a, b in zip(asked, w)), i) for i, w in whole if i != q)
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(best[:k], 1)}
    return out


@pytest.mark.parametrize("k, shard_rows, query_rows", [(10, 4096, 20_000), (3, 40, 20), (1, 40, 5)])
def test_answers_equal_scoring_every_pair(spark, k, shard_rows, query_rows):
    draw = np.random.default_rng(k)
    centres = draw.normal(size=(9, 6))
    rows = [(i, (centres[i % 9] + draw.normal(scale=0.2, size=6)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[5][1]) for i in range(90)]  # one vector on many rows
    rows += [(900, None), (901, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [0.0] * 6), (904, [math.inf] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [r for r in rows if r[0] % 10 == 0]
    got = top_inner_products(
        frame.unionByName(frame.where("vec_id < 30")), frame.where("vec_id % 10 = 0"),
        k=k, shard_rows=shard_rows, leaf_rows=8, query_rows=query_rows,
    )
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == every_pair(rows, asked, k)


def test_few_candidates_large_numbers_and_no_rows(spark):
    rows = [(1, [3e6, -1.0]), (2, [2.5e6, 1.0]), (3, [1e300, 0.0]), (4, [1e9 + 0.5, 7.0])]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in top_inner_products(frame, frame).collect()}
    assert len(got) == 12
    assert got[1, 2] == int(3e6 * 1024) * int(2.5e6 * 1024) - 1024 * 1024
    assert got[1, 3] == 2**63 - 1
    assert top_inner_products(frame.limit(0), frame).count() == 0
    assert top_inner_products(frame, frame.limit(0)).count() == 0
