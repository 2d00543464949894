"""Exact search for the vectors with the greatest inner product, with a KD-tree per shard.

Vectors are dealt into shards by a few median splits, so that a shard covers a small part of
the space, and each shard is built into a KD-tree: halved at the median of its widest dimension,
with the tight box around every half. For any query, a box gives the most that a vector inside it
can score. The search of a tree opens boxes in order of that bound and ends when the best box left
cannot reach the k-th score found so far.

Each query first searches the shard that promises most. The k-th score found there travels with
it to the other shards, and shards whose box cannot reach it are not visited at all.
"""

from __future__ import annotations

import heapq
import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_CELLS = 256
EXACT = 2.0**53
LEAST_LONG, MOST_LONG = -(2**63), 2**63 - 1


def median_cells(sample: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value at which each inner node of a full binary tree with `cells` leaves splits."""
    dims, cuts, parts = np.zeros(cells, "int64"), np.zeros(cells), {1: sample}
    for node in range(1, cells):
        rows = parts.pop(node)
        if len(rows):
            dims[node] = (rows.max(axis=0) - rows.min(axis=0)).argmax()
            cuts[node] = np.median(rows[:, dims[node]])
        right = rows[:, dims[node]] > cuts[node]
        parts[2 * node], parts[2 * node + 1] = rows[~right], rows[right]
    return dims, cuts


def cell_of(points: np.ndarray, dims: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    node = np.ones(len(points), "int64")
    while len(node) and node[0] < len(dims):
        node = 2 * node + (points[np.arange(len(points)), dims[node]] > cuts[node])
    return node - len(dims)


def build_tree(points: np.ndarray, leaf_rows: int) -> dict[str, np.ndarray]:
    """A KD-tree over `points`: their order, and for each node its span in it, its box and its first child.

    The children of a node are neighbours; a leaf has child 0.
    """
    order, spans, child = np.arange(len(points)), [(0, len(points))], [0]
    low, high = [points.min(axis=0)], [points.max(axis=0)]
    node = 0
    while node < len(spans):
        start, stop = spans[node]
        wide = high[node] - low[node]
        if stop - start > leaf_rows and wide.max() > 0:
            some, half = order[start:stop], (stop - start) // 2
            order[start:stop] = some[np.argpartition(points[some, wide.argmax()], half)]
            child[node] = len(spans)
            for a, b in ((start, start + half), (start + half, stop)):
                spans.append((a, b))
                child.append(0)
                low.append(points[order[a:b]].min(axis=0))
                high.append(points[order[a:b]].max(axis=0))
        node += 1
    return {"order": order, "spans": np.array(spans), "child": np.array(child), "low": np.stack(low), "high": np.stack(high)}


def most_scores(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The most that any vector in each box can score with each query; never too little, whatever the rounding."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    with np.errstate(over="ignore", invalid="ignore"):  # sums may pass the largest double
        size = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T
        bounds = up @ high.T + down @ low.T + np.where(size < EXACT, 0, size * 2.0**-40)
    return np.where(np.isnan(bounds), np.inf, bounds)


def best_first(tree: dict, points: np.ndarray, query: np.ndarray, bounds: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `points` among which are the `k` best scores of at least `reach`, ties included, and their scores."""
    queue, rows, scores = [(-bounds[0], 0)], np.zeros(0, "int64"), np.zeros(0)
    spans, child, order = tree["spans"], tree["child"], tree["order"]
    while queue and -queue[0][0] >= reach:
        node = heapq.heappop(queue)[1]
        if child[node]:
            for part in (child[node], child[node] + 1):
                if bounds[part] >= reach:
                    heapq.heappush(queue, (-bounds[part], part))
            continue
        start, stop = spans[node]
        score = points[start:stop] @ query
        good = np.flatnonzero(score >= reach)
        if len(good):
            rows, scores = np.append(rows, order[start + good]), np.append(scores, score[good])
            if len(scores) > k:
                reach = max(reach, np.partition(scores, len(scores) - k)[len(scores) - k])
                kept = scores >= reach
                rows, scores = rows[kept], scores[kept]
            elif len(scores) == k:
                reach = max(reach, scores.min())
    return rows, scores


def search_shard(shard: bytes, queries: np.ndarray, reach: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query the best `k` entries of a shard as (score, ids), best first, ties by the least id."""
    tree, points, ids = pickle.loads(shard)
    ordered = points[tree["order"]]
    bounds = most_scores(queries, tree["low"], tree["high"])
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * points.shape[1]
    out = []
    for query, bound, least in zip(queries, bounds, reach, strict=True):
        if largest < EXACT:
            rows, scores = best_first(tree, ordered, query, bound, k, least)
            exact = [int(s) for s in scores]
        else:  # beyond what doubles hold exactly: whole numbers of any length, for every vector of the shard
            rows = np.arange(len(points))
            whole = [int(x) for x in query]
            exact = [sum(a * int(b) for a, b in zip(whole, row, strict=True)) for row in points]
        best = sorted(zip(exact, rows, strict=True), key=lambda x: (-x[0], ids[x[1]][0]))[:k]
        out.append([(min(max(score, LEAST_LONG), MOST_LONG), ids[row]) for score, row in best])
    return out


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x), still a double; only finite vectors."""
    v = F.col("vector")
    largest = F.lit(sys.float_info.max)
    whole = lambda x: F.greatest(F.least(x * F.lit(float(scale)), largest), -largest)
    floor = lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest)))
        .select("id", F.transform(v, lambda x: floor(whole(x))).alias("vector"))
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 10,
    scale: float = 1024, shard_rows: int = 4096, leaf_rows: int = 128, query_rows: int = 20_000, sample_rows: int = 20_000,
) -> DataFrame:
    """(query_id, rank, id, score): the `k` rows of `vectors` with the largest inner product with each of `queries`.

    Components are taken as floor(scale * x), so scores are whole numbers and exact; one beyond
    64 bits is reported as the nearest that fits. A query's own row (the same id) is no candidate,
    ties go to the smaller id, and with fewer candidates all come back. Vectors that are null or
    hold null or non-finite parts take no part, nor do those of another length than most. Rows
    with one id and several vectors are all searched; rows that repeat both count once.

    Equal vectors are searched once, under the few least ids an answer can need. The cells that
    shards are cut from come from a sample of about `sample_rows` vectors, which decides how fast
    the search is, never what it finds. A task holds one shard and at most about `query_rows` queries.
    """
    spark, id_type = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    usable = whole_vectors(vectors, id_col, vector_col, scale)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None or not lengths["n"]:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, {id_col} {id_type}, score long")
    same = F.size("vector") == lengths["n"]
    order = W.partitionBy("vector").orderBy("id")
    once = stored(
        usable.where(same).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "whole-vectors",
    )
    total = once.count()
    part = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(min(1.0, sample_rows / total) * 1_000_000) + 1
    sample = [r["vector"] for r in once.where(part).select("vector").limit(2 * sample_rows).collect()]
    cells = min(MOST_CELLS, 1 << max(0, (total - 1) // shard_rows).bit_length())
    dims, cuts = median_cells(np.array(sample).reshape(len(sample), lengths["n"]), cells)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cell_of(np.stack(batch["vector"]), dims, cuts))

    placed = stored(once.mapInPandas(place, f"vector array<double>, ids array<{id_type}>, cell long"), "vector-cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("blocks"))  # at most MOST_CELLS rows

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"])
        tree = build_tree(points, leaf_rows)
        held = pickle.dumps((tree, points, [list(i) for i in rows["ids"]]), protocol=5)
        return pd.DataFrame({
            "cell": rows["cell"].iloc[:1], "block": rows["block"].iloc[:1],
            "low": [tree["low"][0]], "high": [tree["high"][0]], "shard": [held],
        })

    shards = stored(
        placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")))
        .groupBy("cell", "block").applyInPandas(build, "cell long, block long, low array<double>, high array<double>, shard binary"),
        "vector-shards",
    )
    boxes = (
        shards.select("cell", "block", F.posexplode(F.arrays_zip("low", "high")).alias("at", "edge")).groupBy("cell", "at")
        .agg(F.min("edge.low").alias("low"), F.max("edge.high").alias("high"), (F.max("block") + 1).alias("blocks"))
        .orderBy("cell", "at").toPandas()
    )
    n = lengths["n"]
    cell, count = boxes["cell"].to_numpy()[::n], boxes["blocks"].to_numpy()[::n]
    low, high = boxes["low"].to_numpy().reshape(-1, n), boxes["high"].to_numpy().reshape(-1, n)

    asked = stored(
        whole_vectors(queries, id_col, vector_col, scale).where(same).select(
            F.col("id").alias("query_id"), "vector", F.xxhash64("vector", F.reverse("vector")).alias("ask")
        ).distinct(),
        "vector-queries",
    )
    # Equal queries are searched once. Queries come in blocks, so that no task holds more than one of them.
    turns = max(1, -(-asked.count() // query_rows))
    distinct = asked.dropDuplicates(["ask"]).select("ask", "vector", F.pmod("ask", F.lit(turns)).alias("turn"))

    def send(first: bool):
        """Routes of queries to shards: to a block of the most promising cell, or to all others within reach."""
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    bounds = most_scores(np.stack(batch["vector"]), low, high)
                    home = bounds.argmax(axis=1)
                    block = batch["ask"].to_numpy() % count[home]
                    if first:
                        yield batch.assign(cell=cell[home], block=block, reach=-np.inf)
                        continue
                    for c in range(len(cell)):
                        near = bounds[:, c] >= batch["reach"].to_numpy()
                        for b in range(count[c]):
                            others = near & ~((home == c) & (block == b))
                            if others.any():
                                yield batch[others].assign(cell=cell[c], block=b)
        return route

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(held):
            found = search_shard(held["shard"].iloc[0], np.stack(wanted["vector"]), wanted["reach"].to_numpy(), k + 1)
            out = [(ask, ids, score) for ask, best in zip(wanted["ask"], found, strict=True) for score, ids in best]
        return pd.DataFrame(out, columns=["ask", "ids", "score"])

    def visit(some: DataFrame, first: bool) -> DataFrame:
        routed = some.mapInPandas(send(first), "ask long, vector array<double>, turn long, reach double, cell long, block long")
        # Each block of queries meets each shard once.
        offered = shards.select("cell", "block", "shard", F.explode(F.expr(f"sequence(0L, {turns - 1}L)")).alias("turn"))
        keys = ["cell", "block", "turn"]
        return routed.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, f"ask long, ids array<{id_type}>, score long")

    near = stored(visit(distinct.withColumn("reach", F.lit(0.0)), True), "first-scores")
    # A full first answer sets the score to beat. One at the edge of 64 bits may stand for any beyond it.
    kth = near.groupBy("ask").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    safe = (F.col("n") > k) & (F.abs("least") < int(EXACT))
    reached = distinct.join(kth, "ask", "left").select(
        "ask", "vector", "turn", F.when(safe, F.col("least").cast("double")).otherwise(float("-inf")).alias("reach")
    )
    found = near.unionByName(visit(reached, False))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        asked.select("query_id", "ask").join(found, "ask").select("query_id", "score", F.explode("ids").alias("id"))
        .where(F.col("id") != F.col("query_id")).distinct()
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)
    )
