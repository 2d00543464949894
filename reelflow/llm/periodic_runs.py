"""Stretches of text that repeat themselves back to back: "spam spam spam spam", looped menus.

A run is a stretch of words with smallest period p (words p apart are equal) that no
neighbouring word extends. Runs are read off maximal pairs: two suffixes i < j of a text that
share exactly l words and have different words on their left are the run of period j - i that
starts at i and has l + j - i words, once l is long enough next to j - i. The pairs come from the
tree of LCP intervals, built bottom-up; each node keeps its suffixes in one sorted list for each
left word, so only suffixes with different left words are ever compared.

Most text holds nothing of the kind. A pass over the distances between equal word sequences
leaves the few stretches that could hold a run, and only those get a suffix array.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 8_000_000
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def least_shared(least: int, repeats: int) -> int:
    """The fewest words that two suffixes one period apart share at the start of any run."""
    return min(max(least - period, (repeats - 1) * period) for period in range(1, least + 1))


def regions(alive: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds [from, to) of the unbroken stretches of the sorted positions `alive`, each inside one text."""
    first = np.ones(len(alive), bool)
    first[1:] = (np.diff(alive) != 1) | (np.diff(text_of[alive]) != 0)
    at = np.flatnonzero(first)
    return alive[at], alive[np.append(at[1:], len(alive)) - 1] + 1 if len(at) else alive


def candidate_stretches(words: np.ndarray, text_of: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches [from, to) outside which no run lies, with one word to spare on either side.

    The first words of a run with period p all start a sequence of `span` words that comes
    again p words later, or sooner. So a place whose sequence next returns too far off for the
    stretch around it cannot belong to a run; taking such places out shortens the stretches,
    until nothing changes. Sequences are compared by hash: a chance hit only costs time.
    """
    span = least_shared(least, repeats)
    if len(words) <= span:
        return
    salt = np.random.default_rng(7).integers(1, 2**63, max(int(words.max()), int(text_of.max())) + 1, "uint64")
    n = len(words) - span + 1
    mark = salt[text_of[:n]].copy()
    for k in range(span):
        mark = mark * np.uint64(0x9E3779B97F4A7C15) + salt[words[k : k + n]]
    order = np.argsort(mark, kind="stable")
    again = mark[order[1:]] == mark[order[:-1]]
    gap = np.zeros(n, "int64")
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    alive = np.flatnonzero((gap > 0) & (text_of[:n] == text_of[span - 1 :]))
    while len(alive):
        start, stop = regions(alive, text_of)
        near = (repeats - 1) * gap[alive] <= np.repeat(stop - start, stop - start) + span - 1
        if near.all():
            break
        alive = alive[near]
    if len(alive):
        edges = np.flatnonzero(np.diff(text_of, prepend=-1, append=-1))
        for a, b in zip(*regions(alive, text_of), strict=True):
            t = np.searchsorted(edges, a, "right")
            reach = (b - a + span - 1) // (repeats - 1) + span
            yield max(int(edges[t - 1]), int(a) - 1), min(int(edges[t]), int(b + reach))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of `words` by prefix doubling, and the words each suffix shares with the one before.

    Every text in `words` must end in a word found nowhere else.
    """
    ranks, step = [np.unique(words, return_inverse=True)[1].astype("int64")], 1
    while ranks[-1].max() < len(words) - 1:
        last = ranks[-1]
        ahead = np.append(last[step:], np.zeros(min(step, len(last)), "int64"))
        ranks.append(np.unique(last * len(words) + ahead, return_inverse=True)[1].astype("int64"))
        step *= 2
    order = np.argsort(ranks[-1])
    shared = np.zeros(len(order), "int64")
    for rank in reversed(ranks):
        shared[1:] += np.where(rank[order[1:] + shared[1:]] == rank[order[:-1] + shared[1:]], step, 0)
        step //= 2
    return order, shared


def maximal_pairs(order: np.ndarray, shared: np.ndarray, left: np.ndarray, least: int, repeats: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all maximal pairs close enough to be runs."""
    found = set()

    def join(one: list, other: list, depth: int) -> list:
        """Suffixes of two subtrees under a node of `depth` shared words: note the pairs, then merge into the larger."""
        if one[0] < other[0]:
            one, other = other, one
        reach, classes = depth // (repeats - 1), one[1]
        for word, places in other[1].items():
            for against, held in classes.items():
                if against != word:
                    for i in places:
                        for j in held[bisect_left(held, i - reach) : bisect_left(held, i + reach + 1)]:
                            period = abs(i - j)
                            if period + depth >= least:
                                found.add((min(i, j), period + depth, period))
        for word, places in other[1].items():
            held = classes.setdefault(word, places)
            if held is not places:
                if len(held) < len(places):
                    held, places = places, held
                    classes[word] = held
                for i in places:
                    insort(held, i)
        one[0] += other[0]
        return one

    floor, open_nodes = least_shared(least, repeats), []
    suffixes, depths, lefts = order.tolist(), np.append(shared[1:], 0).tolist(), left[order].tolist()
    for suffix, depth, word in zip(suffixes, depths, lefts, strict=True):
        if depth < floor and not open_nodes:
            continue
        done = [1, {word: [suffix]}]
        while open_nodes and open_nodes[-1][0] > depth:
            at, rest = open_nodes.pop()
            done = join(rest, done, at)
        if depth >= floor:
            if open_nodes and open_nodes[-1][0] == depth:
                open_nodes[-1][1] = join(open_nodes[-1][1], done, depth)
            else:
                open_nodes.append([depth, done])
        else:
            while open_nodes:  # what is shared from here on is too short for a run
                at, rest = open_nodes.pop()
                done = join(rest, done, at)
    return found


def find_runs(words: np.ndarray, text_of: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in `words`, the coded words of texts numbered by `text_of`, in order."""
    stretches = list(candidate_stretches(words, text_of, least, repeats))
    if not stretches:
        return []
    ends = int(words.max()) + 1 + np.arange(len(stretches))
    joined = np.concatenate([np.append(words[a:b], end) for (a, b), end in zip(stretches, ends, strict=True)])
    begins = np.cumsum([0] + [b - a + 1 for a, b in stretches])
    left = np.append(-1, joined[:-1])
    left[begins[:-1]] = -1 - np.arange(len(stretches))
    order, shared = suffix_order(joined)
    shortest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(order, shared, left, least, repeats):
        at = int(np.searchsorted(begins, start, "right")) - 1
        a, b = stretches[at]
        start += a - int(begins[at])
        # A run that touches the edge of its stretch is whole only if the text ends there too.
        whole_left = start > a or a == 0 or text_of[a - 1] != text_of[a]
        whole_right = start + length < b or b == len(words) or text_of[b] != text_of[b - 1]
        if whole_left and whole_right:
            shortest[start, length] = min(period, shortest.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in shortest.items())


def collapse_slice(texts: list[str | None], least: int, repeats: int) -> list[dict]:
    """The runs of each text, and the text with only the first period of each."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(words) for words in split])
    bounds = np.append(0, np.cumsum(sizes))
    flat = np.empty(bounds[-1], object)
    flat[:] = [w for words in split for w in words]
    runs = find_runs(pd.factorize(flat)[0], np.repeat(np.arange(len(split)), sizes), least, repeats) if len(flat) else []
    of_text: dict[int, list] = {}
    for start, length, period in runs:
        at = int(np.searchsorted(bounds, start, "right")) - 1
        of_text.setdefault(at, []).append({"start": start - int(bounds[at]), "length": length, "period": period})
    out = []
    for n, words in enumerate(split):
        if n in of_text:
            kept = np.ones(len(words), bool)
            for run in of_text[n]:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [w for w, keep in zip(words, kept, strict=True) if keep]
        out.append({"runs": of_text.get(n, []), "collapsed": b" ".join(words).decode("utf-8", "surrogatepass")})
    return out


def collapse_runs(docs: DataFrame, text_col: str = "text", *, least: int = 6, repeats: int = 4) -> DataFrame:
    """`docs` with its columns `runs` and `collapsed` added, or replaced where it has such columns.

    Words are what stands between ASCII white space. `runs` lists the runs of at least `least`
    words and `repeats` periods as (start, length, period) in words, by start, then period.
    `collapsed` is the text without the words that lie in a run beyond its first period, joined
    by single spaces. A null or empty text has no run and collapses to the empty text. Only the
    text travels to Python; rows keep their place, so repeated rows and null ids need no care.
    """
    if least < 3 or repeats < 2:
        raise ValueError("a run has at least 3 words and 2 periods")
    kind = pa.struct([
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ])

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        parts, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or "")
            if size >= SLICE_BYTES:
                parts.append(pa.array(collapse_slice(some, least, repeats), kind))
                some, size = [], 0
        return pa.concat_arrays([*parts, pa.array(collapse_slice(some, least, repeats), kind)])

    found = search(F.col(text_col).cast("string"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*rest, F.inline(F.array(found)))


def summarise_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: how many runs its text has, the one that repeats most, and digests.

    The run with the greatest length / period is reported, of equals the first, then the shortest
    period; a text without runs has nulls there. `runs_sha256` covers every run as
    `start,length,period` and a line feed, `collapsed_sha256` the text without the repetition.
    """
    found = collapse_runs(docs.select(F.col(id_col), F.col(text_col).alias("text")))
    runs = F.col("runs")

    def more_often(a: Column, b: Column) -> Column:
        ahead = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(ahead != 0, -F.signum(ahead)).otherwise(F.signum(
            F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        )).cast("int")

    best = F.try_element_at(F.array_sort(runs, more_often), F.lit(1))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.array_join(F.transform(runs, lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.select(
        id_col, F.size(runs).cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        id_col, "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
