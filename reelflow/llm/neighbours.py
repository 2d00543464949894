"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to every task. Each vector is stored under
the leaf it falls into. A query walks the tree best bin first: a priority queue holds the
branches it has passed by, nearest centre first, and gives the order in which leaves are
worth a visit. How many leaves are visited is not guessed: it is widened on sample queries,
whose true neighbours are known, until the wanted recall is reached. A query whose leaves
hold too few vectors for a full answer goes on to further ones.

Equal vectors are stored once, with the few least ids that could ever be reported, and
large leaves are cut into blocks, so no task holds more than one block of any leaf.
"""

from __future__ import annotations

import heapq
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

BLOCK_ROWS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest part so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class KMeansTree:
    """Centres of a hierarchical k-means over unit vectors; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 11):
        self.children: list[list[int]] = [[]]
        self.centres: list[np.ndarray] = [np.zeros((0, sample.shape[1]))]
        self.leaf: dict[int, int] = {}
        draw, todo = np.random.default_rng(seed), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            near = None
            if len(rows) > leaf_rows:
                centres = rows[draw.choice(len(rows), branches, replace=False)]
                for _ in range(10):
                    near = (rows @ centres.T).argmax(axis=1)
                    centres = np.stack([
                        rows[near == b].mean(axis=0) if (near == b).any() else centres[b] for b in range(branches)
                    ])
                    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
                near = (rows @ centres.T).argmax(axis=1)
            if near is None or np.bincount(near).max() == len(rows):  # small enough, or all alike
                self.leaf[node] = len(self.leaf)
                continue
            self.centres[node] = centres
            for b in range(branches):
                self.children[node].append(len(self.children))
                todo.append((len(self.children), rows[near == b]))
                self.children.append([])
                self.centres.append(centres[:0])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector falls into."""
        out, todo = np.zeros(len(vectors), "int64"), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaf:
                out[rows] = self.leaf[node]
                continue
            near = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
            todo += [(child, rows[near == b]) for b, child in enumerate(self.children[node]) if (near == b).any()]
        return out

    def visit(self, query: np.ndarray, least: int, held: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first `least` leaves, best bin first, and as many more as it takes to have `rows` of the rows `held` by leaf."""
        queue, leaves, found = [(-1.0, 0)], [], 0
        while queue and (len(leaves) < least or found < rows):
            node = heapq.heappop(queue)[1]
            while node not in self.leaf:
                near = self.centres[node] @ query
                best = int(near.argmax())
                for b, child in enumerate(self.children[node]):
                    if b != best:
                        heapq.heappush(queue, (-float(near[b]), child))
                node = self.children[node][best]
            leaves.append(self.leaf[node])
            found += 0 if held is None else held[leaves[-1]]
        return leaves


def calibrate_visits(tree: KMeansTree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The fewest leaf visits that find `recall` of the true `k` nearest of sample queries."""
    asked = sample[:: max(1, len(sample) // queries)]
    near = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    leaf, total = tree.assign(sample), len(tree.leaf)
    needed = []
    for query, found in zip(asked, near, strict=True):
        order = {x: n for n, x in enumerate(tree.visit(query, total), 1)}
        needed += [order[leaf[i]] for i in found[1:]]
    return int(np.quantile(needed, recall, method="higher")) if needed else total


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) as doubles, without vectors that are null, empty, zero or hold null or non-finite parts."""
    v = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0))
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 5,
    recall: float = 0.97, sample_rows: int = 20_000, leaf_rows: int = 100,
) -> DataFrame:
    """(query_id, rank, id, score): the `k` rows of `vectors` with the largest cosine to each row of `queries`.

    A query's own row (the same id) is no candidate. Ties go to the smaller id; with fewer
    candidates, all come back. `recall` is what sample queries must reach. The tree is
    fitted on about `sample_rows` vectors, at `leaf_rows` of them to a leaf; all vectors are
    indexed. Vectors that are null, empty, zero or hold null or non-finite parts take no
    part, nor do those of another length than most. An id should name one vector: rows
    that repeat both count once, and rows with one id and several vectors are all searched.
    """
    spark, id_type = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    usable = usable_vectors(vectors, id_col, vector_col)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    if lengths is None:
        return spark.createDataFrame([], result)
    same = F.size("vector") == lengths["n"]
    # The k + 1 least ids of equal vectors are all that an answer can need; the limit applies before the shuffle.
    order = W.partitionBy("vector").orderBy("id")
    once = stored(
        usable.where(same).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "vectors",
    )
    total = once.count()
    part = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(min(1.0, sample_rows / total) * 1_000_000) + 1
    rows = once.where(part).select("vector").limit(2 * sample_rows).collect()
    sample = unit(np.array([r["vector"] for r in rows]) if rows else np.eye(1, lengths["n"]))
    tree = KMeansTree(sample, leaf_rows)
    visits = calibrate_visits(tree, sample, k, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(unit(np.stack(batch["vector"]))))

    placed = stored(once.mapInPandas(place, f"vector array<double>, ids array<{id_type}>, leaf long"), "leaves")
    # One row per leaf, and there are at most 2 * sample_rows leaves.
    sizes = stored(
        placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.sum(F.size("ids")).alias("rows")),
        "leaf-sizes",
    )
    blocks, held = sizes.select("leaf", "blocks"), np.zeros(len(tree.leaf), "int64")
    for r in sizes.collect():
        held[r["leaf"]] = r["rows"]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = [tree.visit(v, visits, held, k + 1) for v in unit(np.stack(batch["vector"]))]
                yield batch.assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    stock = placed.join(F.broadcast(blocks), "leaf").select(
        "leaf", F.pmod(F.xxhash64("vector"), F.col("blocks")).alias("block"), "vector", "ids"
    )
    asked = stored(
        usable_vectors(queries, id_col, vector_col).where(same).select(
            F.col("id").alias("query_id"), "vector", F.xxhash64("vector", F.reverse("vector")).alias("ask")
        ).distinct(),
        "queries",
    )
    routed = (
        asked.dropDuplicates(["ask"]).select("ask", "vector").mapInPandas(route, "ask long, vector array<double>, leaf long")
        .join(F.broadcast(blocks), "leaf")
        .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "ask", "vector")
    )

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(columns=["ask", "ids", "score"], dtype=object)
        if not len(wanted) or not len(held):
            return empty
        have, ids, out = unit(np.stack(held["vector"])), held["ids"].to_numpy(), []
        for start in range(0, len(wanted), 512):
            some = wanted.iloc[start : start + 512]
            units = unit(np.stack(some["vector"]))
            near = units @ have.T
            # Products of a matrix may differ in their last bits for equal rows, so ties are kept and scored anew.
            edge = np.partition(near, max(0, len(have) - k - 1), axis=1)[:, max(0, len(have) - k - 1)] - 1e-12
            for ask, one, row, least in zip(some["ask"], units, near, edge, strict=True):
                at = np.flatnonzero(row >= least)
                score = np.clip((have[at] * one).sum(axis=1), -1.0, 1.0)
                first = np.array([i[0] for i in ids[at]])
                out += [(ask, ids[at[i]], score[i]) for i in np.lexsort((first, -score))[: k + 1]]
        return pd.DataFrame(out, columns=["ask", "ids", "score"])

    found = routed.groupBy("leaf", "block").cogroup(stock.groupBy("leaf", "block")).applyInPandas(
        search, f"ask long, ids array<{id_type}>, score double"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        asked.select("query_id", "ask").join(found, "ask").select("query_id", "score", F.explode("ids").alias("id"))
        .where(F.col("id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)
    )
