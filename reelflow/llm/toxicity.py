"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: words and word beginnings that toxic texts have far more often than
clean ones. Trees then weigh how dense such words are, how near they stand to a word that
addresses the reader, and how the text is written (capitals, punctuation, signs hidden in
words). An isotonic fit turns the trees' margin into a probability.

While the trees learn, each half of the labelled texts is measured with a lexicon learned
from the other half, and the calibration has texts of its own, so nothing is fitted to what
another part has memorised.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W_]+")
HIDDEN = re.compile(r"[^\W\d_][@$*#0-9]+[^\W\d_]")
STEM_LENGTHS = (4, 5, 6)

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer "
    "tu toi te ton ta tes vous votre vos tú ti contigo usted ustedes vosotros".split()
)
FEATURES = ("density", "distinct", "hits", "near_reader", "reader", "capitals", "punctuation", "exclamations",
            "hidden", "words")


def terms(word: str) -> list[str]:
    """A word and its beginnings (marked with ~), under which the lexicon may know it."""
    return [word, *(word[:n] + "~" for n in STEM_LENGTHS if len(word) >= n)]


class Hits(dict):
    """word -> whether the lexicon knows it; remembers what it has looked up."""

    def __init__(self, lexicon: frozenset[str], most: int = 500_000):
        super().__init__()
        self.lexicon, self.most = lexicon, most

    def __missing__(self, word: str) -> bool:
        if len(self) > self.most:
            self.clear()
        known = self[word] = not self.lexicon.isdisjoint(terms(word))
        return known


def features(text: str, known: Hits) -> list[float]:
    """The values of FEATURES for one text; all zero for a text without words."""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    hits = [k for k, hit in enumerate(map(known.__getitem__, words)) if hit]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 4) : k + 5]) for k in hits)
    letters = sum(map(len, words))
    upper = len(text) - len(text.translate(WITHOUT_CAPITALS))
    return [
        len(hits) / n, len({words[k] for k in hits}) / math.sqrt(n), float(len(hits)), near / n,
        sum(map(SECOND_PERSON.__contains__, words)) / n, upper / size, (size - letters - n) / size,
        text.count("!") / n, len(HIDDEN.findall(text)) / n, math.log1p(n),
    ]


WITHOUT_CAPITALS = dict.fromkeys(map(ord, "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÀÇÑÁÍÓÚ"))


class ToxicityModel(NamedTuple):
    lexicon: frozenset[str]
    trees: object
    calibration: object


def _part(of: Column) -> Column:
    """0 to 99, fixed by the text, so that copies of a text share a part."""
    return F.pmod(F.xxhash64(of, F.lit("part")), F.lit(100))


def learn_lexicon(rows: DataFrame, most: int = 5000, most_held: int = 100_000) -> frozenset[str]:
    """At most `most` terms that toxic texts have and clean ones hardly ever do, from (text, toxic).

    A task passes its counts on whenever it holds `most_held` terms, so its memory does not grow with its texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pd.DataFrame:
            found = list(seen[0].keys() | seen[1].keys())
            out = pd.DataFrame({"term": found, "toxic": [seen[1][t] for t in found], "clean": [seen[0][t] for t in found]})
            for counts in seen:
                counts.clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[int(toxic)].update({t for w in set(WORD.findall(text.lower())) for t in terms(w)})
                if len(seen[0]) + len(seen[1]) > most_held:
                    yield flush()
        if seen[0] or seen[1]:  # pandas takes a column of no terms for numbers
            yield flush()

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / bad) - F.log((F.col("clean") + 0.5) / good)
    found = (
        rows.mapInPandas(count, "term string, toxic long, clean long").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(3.0, 0.01 * bad)) & (F.col("clean") <= 0.02 * F.col("toxic")) & (odds > 2.5))
        .orderBy(F.desc("toxic"), "term").limit(most)
    )
    return frozenset(r["term"] for r in found.select("term").collect())


def measured_text(text: Column, lexicon: frozenset[str]) -> Column:
    """The values of FEATURES for a column of texts, as a vector. Only the text travels to Python."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Hits(lexicon)
        for batch in batches:
            yield pa.array((features(text.as_py() or "", known) for text in batch), pa.list_(pa.float64()))

    return array_to_vector(measure(text))


def train_toxicity(labelled: DataFrame, *, most_rows: int = 20_000, trees: int = 20) -> ToxicityModel:
    """Learn from (text, toxic) with toxic 0 or 1, on a sample of about `most_rows` distinct texts.

    Rows with a null label are left out; a null text counts as empty. Without labelled texts
    of both kinds there is nothing to learn, and the model scores every text 0.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double").alias("toxic")
    )
    share = min(1.0, most_rows / max(1, rows.count()))
    part = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    rows = stored(rows.where(part < int(share * 1_000_000)).dropDuplicates(["text"]), "toxicity-sample")
    at = _part(F.col("text"))
    rows = rows.withColumn("late", at % 4 == 3)
    first, second = rows.where(at < 50), rows.where(at >= 50)
    measure = lambda some, words: some.select("toxic", "late", measured_text(F.col("text"), words).alias("_features"))
    measured = stored(
        measure(first, learn_lexicon(second)).unionByName(measure(second, learn_lexicon(first))), "toxicity-features"
    )
    kinds = {(r["late"], r["toxic"]) for r in measured.select("late", "toxic").distinct().collect()}
    if {t for _, t in kinds} != {0.0, 1.0}:
        return ToxicityModel(frozenset(), None, None)
    fit_on = measured.where("NOT late") if {(False, 0.0), (False, 1.0)} <= kinds else measured
    check_on = measured.where("late") if {(True, 0.0), (True, 1.0)} <= kinds else measured
    trainer = GBTClassifier(
        labelCol="toxic", featuresCol="_features", predictionCol="_vote", maxIter=trees, maxDepth=3, stepSize=0.3, seed=7
    )
    forest = trainer.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(fit_on.coalesce(2))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="_margin", predictionCol="_calibrated")
    return ToxicityModel(learn_lexicon(rows), forest, calibration.fit(_margins(forest, check_on).coalesce(1)))


def _margins(forest, measured: DataFrame) -> DataFrame:
    """`measured` with `_margin`, the trees' vote from -1 (clean) to 1 (toxic)."""
    vote = F.element_at(vector_to_array("_raw"), 2)
    return forest.transform(measured).withColumn("_margin", 2 / (1 + F.exp(-2 * vote)) - 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `toxicity`, the probability that the text is toxic.

    A null text counts as empty. Texts on one step of the calibration are ordered by the
    trees' margin within 0.1 %. Rows are scored where they lie. A column that is already
    called `toxicity` is replaced; others may have any name.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "toxicity"]
    if model.trees is None:
        return docs.select(*kept, F.lit(0.0).alias("toxicity"))
    # The rows travel in one column, so that theirs cannot clash with those of the trees.
    measured = docs.select(F.struct(*kept).alias("_row"), measured_text(F.col(f"`{text_col}`"), model.lexicon).alias("_features"))
    scored = model.calibration.transform(_margins(model.trees, measured))
    score = 0.999 * F.col("_calibrated") + 0.001 * (F.col("_margin") + 1) / 2
    return scored.select("_row.*", score.alias("toxicity"))
