"""Exact near-duplicate groups: texts linked when the Jaccard similarity of their word n-grams is high.

Each text's n-grams are hashed into groups, and two things are read off the groups:

* *Who may match.* Sets that differ in at most h n-grams, hashed into more than h groups,
  agree entirely in one group, and also in one of the first h + 1 that are filled. A text is
  therefore filed under a hash of the content of each of those; texts that never meet under a
  key cannot be linked. Empty groups, in which unrelated texts agree as well, only count for
  the rare set with no more than h filled ones. A shared passage does not bring texts
  together, as a group holds n-grams from everywhere in the text.
* *Who does.* Texts that meet, directly or through others, are indexed by their group
  counts in an R-tree. The overlap of two sets is at most the sum of the smaller count in
  every group, so whole boxes are passed over by that sum, and what survives is verified
  on the full sets. Texts already linked through others are not compared again.

Copies share one place throughout, and a task keeps one text per key before anything is
shuffled, so neither copies nor crowded keys gather in a task. Candidate groups larger
than a cell are cut by set size, and only cells of similar sizes meet.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import IntegralType

from reelflow.llm.common import likely_in
from reelflow.operators.graph import connected_components
from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 20
WINDOW = 1.5  # each window of set sizes starts this much above the one before
CELL_ROWS = 1000
COUNTS = 256


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_POWERS = _powers(1 << 12)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in order; words are cut at ASCII white space and A-Z are lower-cased."""
    data, out, start = text.encode(errors="replace").lower(), [], 0
    while start < len(data):
        end = min(len(data), start + SLICE)
        while end < len(data) and not _SPACES[data[end]]:
            end += 1
        part = np.frombuffer(data, np.uint8, end - start, start)
        start = end
        inside = ~_SPACES[part]
        first = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
        if not len(first):
            continue
        at = np.arange(len(part)) - np.repeat(np.r_[0, first[1:]], np.diff(np.r_[0, first[1:], len(part)]))
        at[: first[0]] = 0
        at[first[0] : first[1] if len(first) > 1 else None] -= first[0]
        powers = _POWERS if at.max() < len(_POWERS) else _powers(int(at.max()))
        out.append(_mix(np.add.reduceat(np.where(inside, _BYTES[part] * powers[at], np.uint64(0)), first)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct hashes of a text's runs of `words` words, sorted; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = _mix(total * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k])
    return np.unique(total)


def set_id(grams: np.ndarray) -> int:
    """One number for a whole set; 0 for an empty one."""
    return int(_mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def _windows(size: int, similarity: float) -> list[tuple[int, int, int]]:
    """(window, groups, differ) for each window of set sizes that a set of `size` lies in.

    Window k goes from WINDOW**k to WINDOW**(k+1) / similarity, so any two sizes that a link
    allows share one. Two linked sets in it differ in fewer n-grams than it has groups; a
    set of `size` and one linked to it, in at most `differ`.
    """
    apart = (1 - similarity) / (1 + similarity)
    k, out = int(np.log(size) / np.log(WINDOW)) + 1, []
    while k >= 0 and WINDOW ** (k + 1) / similarity * (1 + 1e-9) >= size:
        if WINDOW**k <= size * (1 + 1e-9):
            most = WINDOW ** (k + 1) / similarity
            differ = (size + min(most, size / similarity)) * apart
            out.append((k, int(2.2 * most * apart + 1e-6) + 2, int(differ + 1e-6)))
        k -= 1
    return out


def keys(grams: np.ndarray, similarity: float) -> np.ndarray:
    """The keys that a set of n-grams is filed under; linked sets share at least one."""
    spread, out = _mix(grams + np.uint64(77)), []
    for window, groups, differ in _windows(len(grams), similarity):
        content, group = np.zeros(groups, np.uint64), (spread >> np.uint64(20)) % np.uint64(groups)
        np.add.at(content, group, grams)
        place = np.arange(groups, dtype=np.uint64) + np.uint64(window << 32)
        filled = np.flatnonzero(np.bincount(group.astype("int64"), minlength=groups))
        # Of two linked sets, the one whose first differ + 1 filled groups end earlier agrees with the other in
        # one of them. With fewer filled, a linked set may agree in empty groups alone.
        used = filled[: differ + 1] if len(filled) > differ else slice(None)
        out.append(_mix(content[used] ^ _mix(place[used] + np.uint64(_BASE))))
    return np.concatenate(out)


class CountTree:
    """An R-tree over group counts, packed from the leaves up."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, fan: int = 16):
        self.fan, self.order = fan, np.lexsort((*counts.T[:4], sizes))
        level = (counts[self.order], sizes[self.order], sizes[self.order])
        self.levels = [level]
        while len(level[0]) > fan:
            cuts = np.arange(0, len(level[0]), fan)
            level = (np.maximum.reduceat(level[0], cuts), np.minimum.reduceat(level[1], cuts),
                     np.maximum.reduceat(level[2], cuts))
            self.levels.append(level)

    def search(self, counts: np.ndarray, size: int, similarity: float) -> np.ndarray:
        """The points whose overlap with the given counts may be enough for a link."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least_size, largest = (x[at] for x in self.levels[depth])
            needed = similarity / (1 + similarity) * (size + np.maximum(least_size, similarity * size))
            at = at[(np.minimum(most, counts).sum(axis=1) >= needed - 1e-6) & (largest >= similarity * size - 1e-6)
                    & (least_size * similarity <= size + 1e-6)]
            if depth:
                below = (at[:, None] * self.fan + np.arange(self.fan)).ravel()
                at = below[below < len(self.levels[depth - 1][0])]
        return self.order[at]


def links(sets: list[np.ndarray], cells: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect what is linked among `sets`: enough to know every component, not every pair.

    Sets of two cells are compared across the cells only.
    """
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([
        np.bincount((_mix(s) % np.uint64(COUNTS)).astype("int64"), minlength=COUNTS).astype("int32") for s in sets
    ])
    tree, root, two = CountTree(counts, sizes), list(range(len(sets))), len(set(cells)) > 1

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, grams in enumerate(sets):
        for j in tree.search(counts[i], sizes[i], percent / 100).tolist():
            if j >= i or two and cells[i] == cells[j] or top(i) == top(j):
                continue
            both = len(np.intersect1d(grams, sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                root[top(i)] = top(j)
                yield i, j


def one_by_one(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch whose last column is text; only one text at a time is held as a Python string."""
    *others, texts = batch.columns
    return zip(*(c.to_pylist() for c in others), (t.as_py() for t in texts), strict=True)


def as_links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["src", "dst"])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id): each text's group of near duplicates, named by its least id.

    A text's set holds its distinct runs of `words` words; a shorter text is one run. Two texts
    are linked when their sets' intersection is at least `percent` % of their union, and a
    group is all that links reach. Null, empty and blank texts have no set and stand alone.
    One row per row given; rows that repeat an id each count. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, words, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of `docs` that stay, with all their columns: of each group, the text with the least id.

    A text without an id stays only if its whole group has none. Rows are told apart by id
    and text; rows equal in both stay or go together. Texts without words all stay.
    """
    groups = _grouped(docs, id_col, text_col, words, percent)
    lost = stored(groups.where("mark != first_mark").select(F.struct("id", "mark").alias("_row")).distinct(), "near-lost")
    row = F.struct(F.col(id_col).alias("id"), _mark(F.col(id_col), F.col(text_col)).alias("mark"))
    return docs.withColumn("_row", row).join(lost, "_row", "left_anti").select(*docs.columns)


def _mark(name: Column, text: Column) -> Column:
    """A number for a row's id and text together, also where the id is null or comes with several texts."""
    return F.xxhash64(name, F.coalesce(text, F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """(id, mark, n, component_id, first_mark): each row's group, and the mark of the row that stands for it."""
    kind, similarity = docs.schema[id_col].dataType, percent / 100
    # Next to a null, pandas holds whole numbers as floats, which are not exact; text is.
    carried = "string" if isinstance(kind, IntegralType) else kind.simpleString()
    texts = docs.select(
        F.col(id_col).cast(carried).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        _mark(F.col(id_col), F.col(text_col)).alias("mark"),
    )

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per text (id, n, node, and its mark as lead), and a row per key and text that shares it (key, node, lead)."""
        names = ["key", "node", "lead", "id", "n"]
        held, size = [], 0

        def flush() -> pd.DataFrame:
            key, node = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            new = np.r_[True, key[1:] != key[:-1]]
            fresh = new | np.r_[True, node[1:] != node[:-1]]
            lead = node[np.flatnonzero(new)][np.cumsum(new) - 1]
            return pd.DataFrame(
                {"key": key[fresh], "node": node[fresh], "lead": lead[fresh], "id": None, "n": -1}, columns=names
            )

        for batch in batches:
            rows = []
            for i, text, mark in zip(batch["id"], batch["text"], batch["mark"], strict=True):
                grams = shingles(text, words)
                node = set_id(grams)
                rows.append((node, node, mark, i, len(grams)))
                if len(grams):
                    own = keys(grams, similarity).view(np.int64)
                    held.append((own, np.full(len(own), node)))
                    size += len(own)
                if size > 1_000_000:
                    yield flush()
                    held, size = [], 0
            yield pd.DataFrame(rows, columns=names)
        if held:
            yield flush()

    filed = texts.mapInPandas(file, f"key long, node long, lead long, id {carried}, n long").withColumn(
        "id", F.col("id").cast(kind)
    )
    # Rows with a lead of their own task are decided; they are dealt by node, away from their key.
    leads = (F.col("n") < 0) & (F.col("node") == F.col("lead"))
    dealt = filed.withColumn("key", F.when(leads, F.col("key")).otherwise(F.xxhash64("node", "key", "id")))
    least = F.min(F.when(leads, F.col("node"))).over(W.partitionBy("key"))
    met = stored(
        dealt.withColumn("lead", F.when(leads, least).otherwise(F.col("lead")))
        .where((F.col("n") >= 0) | (F.col("node") != F.col("lead"))).select("node", "lead", "id", "n"),
        "near-met",
    )
    rows = met.where("n >= 0").select("id", "n", "node", F.col("lead").alias("mark"))
    pairs = stored(met.where("n < 0").select(F.col("node").alias("src"), F.col("lead").alias("dst")).distinct(), "near-pairs")
    ends = pairs.select(F.col("src").alias("name")).unionByName(pairs.select(F.col("dst").alias("name"))).distinct()
    candidates = stored(connected_components(ends, pairs).select(F.col("name").alias("node"), "component"), "near-candidates")
    # A group of up to CELL_ROWS texts is one cell. A larger one is cut by set size into bands so
    # wide that links stay within a band and its neighbours, and crowded bands into parts.
    bands = stored(
        rows.where("n > 0").join(candidates, "node")
        .groupBy("node", "component", "n").agg(F.min("mark").alias("chosen"))
        .withColumn("band", F.floor(F.log(F.col("n").cast("double")) / -math.log(similarity) + 1e-9).cast("int")),
        "near-chosen",
    )
    crowded = bands.groupBy("component").count().where(F.col("count") > CELL_ROWS).select("component")
    parts = bands.join(crowded, "component", "left_semi").groupBy("component", "band").agg(
        F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("parts")
    )
    near = F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1))))
    cell = lambda band, part: band.cast("long") * (1 << 32) + part
    small = bands.join(crowded, "component", "left_anti").select(
        "node", "component", "chosen", *(F.lit(0).cast("long").alias(c) for c in ("cell", "other"))
    )
    large = (
        bands.join(parts, ["component", "band"])
        .select("node", "component", "chosen", cell(F.col("band"), F.pmod("node", "parts")).alias("cell"), near.alias("band"))
        .join(parts, ["component", "band"])
        .select("node", "component", "chosen", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "band")
        .select("node", "component", "chosen", "cell", cell(F.col("band"), F.col("part")).alias("other"))
    )
    # A table of marks alone is the most likely to be small enough for a broadcast.
    wanted = stored(bands.select(F.col("chosen").alias("mark")).distinct(), "near-marks")
    compared = (
        likely_in(texts, "mark", wanted)
        .join(small.unionByName(large).withColumnRenamed("chosen", "mark"), "mark")
        .select("component", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "cell",
                "node", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, out = (r for b in batches for r in one_by_one(b)), []
        for _, group in groupby(stream, key=lambda r: r[:3]):
            sets = {}
            for *_, cell, node, text in group:
                grams = shingles(text, words)
                if set_id(grams) == node:  # marks may collide
                    sets[node] = (cell, grams)
            node, (cell, grams) = list(sets), zip(*sets.values(), strict=True) if sets else ((), ())
            out += [(node[i], node[j]) for i, j in links(list(grams), list(cell), percent)]
            if len(out) > 50_000:
                yield as_links(out)
                out = []
        yield as_links(out)

    task = ["component", "low", "high"]
    linked = stored(
        compared.repartition(*task).sortWithinPartitions(*task).mapInArrow(compare, "src long, dst long"), "near-links"
    )
    groups = connected_components(candidates.select(F.col("node").alias("name")), linked).withColumnRenamed("name", "node")
    placed = rows.where("n > 0").join(groups, "node", "left").select(
        "id", "mark", "n", F.coalesce("component", "node").alias("component")
    )
    placed = stored(placed, "near-groups")
    first = placed.groupBy("component").agg(
        F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "mark"))["mark"].alias("first_mark")
    )
    return placed.join(first, "component").select("id", "mark", "n", "component_id", "first_mark").unionByName(
        rows.where("n = 0").select("id", "mark", "n", F.col("id").alias("component_id"), F.col("mark").alias("first_mark"))
    )
