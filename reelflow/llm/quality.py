"""Judge text quality without hand-made labels.

Several rough labellers each look at one thing (capitals, trailing signs, tables, repeated
words, ...) and vote good, poor or nothing. Expectation-maximisation over the counts of
vote patterns estimates how accurate each labeller is, from how they agree. The resulting
posterior labels then train a linear scorer over hashed word shapes, which also judges
texts on which no labeller has a say.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 4096
SIGNS = re.compile(r"[^\w\s]{2,}$")
VOTES = ("capitals", "signs", "tables", "repeats", "one_word", "symbols", "sentences", "word_length")


class Shapes(dict):
    """word -> (bucket of its shape, how it is written); remembers what it has looked up.

    A shape keeps signs and turns letters into a or A and digits into 0, each run once.
    """

    def __missing__(self, word: str) -> tuple[int, bool, bool, bool]:
        if len(self) > 300_000:
            self.clear()
        shape = re.sub(r"(.)\1+", r"\1", "".join(
            "0" if c.isdigit() else ("A" if c.isupper() else "a") if c.isalpha() else c for c in word
        ))
        letters = sum(map(str.isalpha, word))
        out = (
            crc32(shape.encode()) % (BUCKETS - 64), word.isupper() and letters > 1, bool(SIGNS.search(word)),
            not letters,
        )
        self[word] = out
        return out


def describe(text: str, shapes: Shapes) -> tuple[list[int], dict[int, float]]:
    """A text's votes (1 good, 0 poor, -1 undecided, -2 no say; in the order of VOTES) and its hashed features."""
    words = text.split()
    n = len(words)
    if not n:
        return [-2] * len(VOTES), {BUCKETS - 64: 1.0}
    known = [shapes[w] for w in words]
    buckets = Counter(k[0] for k in known)
    capitals, signs, bare = (sum(k[i] for k in known) / n for i in (1, 2, 3))
    counts = Counter(words)
    distinct, top = len(counts) / n, max(counts.values()) / n
    length = sum(map(len, words)) / n
    ended = sum(w[-1] in ".?!" for w in words) / n
    expected = min(1.0, 12 / n**0.5)  # longer texts repeat more words
    votes = [
        0 if capitals > 0.5 else -1 if capitals > 0.1 else 1,
        0 if signs > 0.2 else -1 if signs > 0.05 else 1,
        0 if counts["|"] / n > 0.2 else -1 if counts["|"] else 1,
        -2 if n < 20 else 0 if distinct < 0.3 * expected else 1 if distinct > 0.6 * expected else -1,
        -2 if n < 10 else 0 if top > 0.4 else 1 if top < 0.2 else -1,
        0 if bare > 0.3 else -1 if bare > 0.05 else 1,
        -2 if n < 20 else 1 if 0.02 < ended < 0.4 else 0 if ended > 0.8 else -1,
        -2 if n < 5 else 0 if length > 20 or length < 2 else 1 if length < 12 else -1,
    ]
    values = {b: c / n for b, c in buckets.items()}
    for k, v in enumerate((capitals, signs, bare, top, min(1.0, distinct / expected), min(1.0, length / 40))):
        values[BUCKETS - 63 + 10 * k + min(9, int(10 * v))] = 1.0
    return votes, values


def estimate_labels(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """The probability that a text with each pattern of votes is good, by expectation-maximisation.

    Each labeller has a chance of each vote on good texts and another on poor ones, and votes
    are independent given the quality. A labeller without a say
    (-2) counts for nothing; an undecided one (-1) does count. The first guess is that one poor vote makes a text poor.
    """
    if not patterns:
        return {}
    votes, weight = np.array(list(patterns)), np.array(list(patterns.values()), float)
    said = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    belief = np.where((votes == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        chances = []
        for b in (belief, 1 - belief):
            seen = np.einsum("p,pkv->kv", weight * b, said) + 0.5
            chances.append(np.log(seen / seen.sum(1, keepdims=True)))
        prior = np.clip((weight @ belief + 1) / (weight.sum() + 2), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + np.einsum("pkv,kv->p", said, chances[0] - chances[1])
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if abs(new - belief).max() < 1e-9:
            break
        belief = new
    return {tuple(int(v) for v in p): float(b) for p, b in zip(votes, belief, strict=True)}


class QualityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def train_quality(docs: DataFrame, text_col: str = "text", *, most_rows: int = 20_000) -> QualityModel:
    """Learn what good text looks like from `docs` alone.

    The labellers' accuracies come from the votes on every text. The scorer is fitted to a
    sample of at most about `most_rows` distinct texts, each once as good and once as poor, weighted by its
    posterior. Null texts count as empty; with no text at all, every text scores 0.5.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.count()
    share = min(1.0, most_rows / max(1, total))
    schema = T.StructType([
        T.StructField("votes", T.ArrayType(T.IntegerType())), T.StructField("n", T.LongType()), T.StructField("mark", T.LongType()),
        T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType())),
    ])

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = Shapes()
        for batch in batches:
            patterns, sample = Counter(), []
            for text in batch["text"]:
                votes, values = describe(text, shapes)
                patterns[tuple(votes)] += 1
                mark = int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), signed=True)
                if mark + 2**63 < share * 2**64:
                    sample.append((votes, 0, mark, sorted(values), [values[k] for k in sorted(values)]))
            yield pd.DataFrame([(list(p), n, 0, None, None) for p, n in patterns.items()] + sample, columns=schema.names)

    seen = stored(texts.mapInPandas(vote, schema), "quality-votes")
    patterns = {
        tuple(r["votes"]): r["n"] for r in seen.where("n > 0").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    }
    good = estimate_labels(patterns)
    if len(good) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0)

    posterior = docs.sparkSession.createDataFrame([(list(p), g) for p, g in good.items()], "votes array<int>, good double")
    vector = F.udf(lambda at, values: SparseVector(BUCKETS, at, values), VectorUDT())
    sample = seen.where("n = 0").dropDuplicates(["mark"]).join(F.broadcast(posterior), "votes").select(vector("at", "values").alias("features"), "good")
    pairs = stored(
        sample.select("features", F.lit(1.0).alias("label"), F.col("good").alias("weight"))
        .unionByName(sample.select("features", F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))),
        "quality-sample",
    )
    fit = LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=100, standardization=False).fit(pairs)
    return QualityModel(fit.coefficients.toArray(), float(fit.intercept))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `quality`, from 0 (poor) to 1 (good).

    A null text counts as empty. Rows are scored where they lie. A column that is already
    called `quality` is replaced.
    """
    weights = model.weights.tolist()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = Shapes()
        for batch in batches:
            margins = np.array([
                sum(weights[k] * v for k, v in describe(text.as_py() or "", shapes)[1].items()) for text in batch
            ], float) + model.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -50, 50))))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality"]
    return docs.select(*kept, score(F.col(f"`{text_col}`")).alias("quality"))
