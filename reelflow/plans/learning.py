"""Learned enrichments of the catalogue with Spark MLlib.

Both models train and score on the executors through MLlib's distributed
estimators; the driver only holds the fitted coefficients and a vocabulary of genres.
Rows whose id ends in '0' are held out of training so accuracy can be measured on
titles the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    Imputer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import split_pieces
from reelflow.plans.context import Catalog

HOLDOUT_SUFFIX = "0"


def is_holdout(id_col: str = "id") -> Column:
    return F.col(id_col).endswith(HOLDOUT_SUFFIX)


def genre_labels(genres: str = "genres") -> Column:
    """Distinct non-empty trimmed genre pieces."""
    return F.array_distinct(F.filter(F.transform(split_pieces(genres), lambda p: F.trim(p)), lambda p: p != ""))


def micro_f1(predicted: DataFrame, actual: DataFrame, key: str = "id") -> float:
    """Micro-averaged F1 of predicted against actual (key, genre) sets."""
    p = predicted.select(key, "genre").distinct().withColumn("p", F.lit(1))
    a = actual.select(key, "genre").distinct().withColumn("a", F.lit(1))
    s = p.join(a, [key, "genre"], "full_outer").agg(
        F.count_if(F.col("p").isNotNull() & F.col("a").isNotNull()).alias("tp"),
        F.count_if(F.col("p").isNotNull() & F.col("a").isNull()).alias("fp"),
        F.count_if(F.col("p").isNull() & F.col("a").isNotNull()).alias("fn"),
    ).first()
    denom = 2 * s["tp"] + s["fp"] + s["fn"]
    return 2 * s["tp"] / denom if denom else 0.0


def _text_features() -> list:
    return [
        RegexTokenizer(inputCol="description", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def train_genre_tagger(labelled: DataFrame, thresholds=(0.1, 0.15, 0.2, 0.3)):
    """Fit text features and a multinomial model on (title, genre) pairs; pick a threshold.

    A title with k genres contributes k training pairs, so a genre's predicted
    probability approximates its share of the title; genres at or above the chosen
    threshold are tagged, and the most likely genre always is. The threshold is the one
    with the best micro-F1 on the training titles.
    """
    features = Pipeline(stages=_text_features()).fit(labelled)
    vocab = sorted(r[0] for r in labelled.select(F.explode("labels")).distinct().collect())
    index = {g: i for i, g in enumerate(vocab)}
    mapping = labelled.sparkSession.createDataFrame(list(index.items()), "genre string, label int")
    pairs = features.transform(labelled).select("id", "features", F.explode("labels").alias("genre")).join(
        F.broadcast(mapping), "genre"
    ).withColumn("label", F.col("label").cast("double"))
    model = LogisticRegression(family="multinomial", maxIter=30, regParam=0.002, elasticNetParam=0.0).fit(pairs)
    scored = score_genres(features, model, labelled, mapping).persist()
    actual = labelled.select("id", F.explode("labels").alias("genre"))
    best = max(thresholds, key=lambda t: micro_f1(tagged(scored, t), actual))
    scored.unpersist()
    return features, model, mapping, best


def score_genres(features, model, rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """(id, genre, p, top): every genre's probability per title and whether it is the most likely."""
    probs = model.transform(features.transform(rows)).select("id", vector_to_array("probability").alias("probs"))
    exploded = probs.select("id", F.posexplode("probs").alias("label", "p"), F.array_max("probs").alias("pmax"))
    return exploded.join(F.broadcast(mapping), "label").select("id", "genre", "p", (F.col("p") >= F.col("pmax")).alias("top"))


def tagged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.where((F.col("p") >= threshold) | F.col("top")).select("id", "genre").distinct()


def genre_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Genres predicted from descriptions for every described title of the latest load."""
    details = Catalog(spark, root).latest.details.where(F.col("description").isNotNull())
    labelled = details.select("id", "description", genre_labels().alias("labels")).where(
        F.col("labels").isNotNull() & (F.size("labels") > 0)
    )
    train = labelled.where(~is_holdout()).persist()
    features, model, mapping, threshold = train_genre_tagger(train)
    # One text per id, chosen deterministically so a retried task predicts the same tags.
    targets = details.groupBy("id").agg(F.min("description").alias("description"))
    out = tagged(score_genres(features, model, targets, mapping), threshold)
    train.unpersist()
    return out


NUMERIC_FEATURES = ("tmdb_score", "tmdb_popularity", "imdb_votes", "release_year", "runtime_minutes")


def score_features(pop: DataFrame) -> DataFrame:
    """Model inputs from popularity rows: numbers, log scales, missing flags, type and genre list."""
    return pop.select(
        "id",
        "imdb_score",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        F.log1p(F.col("tmdb_popularity")).alias("log_popularity"),
        F.log1p(F.col("imdb_votes")).alias("log_votes"),
        F.col("tmdb_score").isNull().cast("double").alias("no_tmdb_score"),
        (F.col("type") == "SHOW").cast("double").alias("is_show"),
        F.coalesce(genre_labels(), F.array().cast("array<string>")).alias("genre_list"),
    ).fillna(0.0, subset=["is_show"])


def train_score_model(train: DataFrame):
    numeric = list(NUMERIC_FEATURES) + ["log_popularity", "log_votes"]
    imputed = [f"{c}_i" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=imputed + ["no_tmdb_score", "is_show", "genre_vec"], outputCol="features"),
        GBTRegressor(labelCol="imdb_score", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, seed=7),
    ]
    return Pipeline(stages=stages).fit(train)


def rmse(df: DataFrame, label: str = "imdb_score", prediction: str = "prediction") -> float:
    return df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]


def imdb_score_model(spark: SparkSession, root: str) -> DataFrame:
    """A predicted IMDB score for every popularity row, from a model trained on non-held-out titles."""
    pop = Catalog(spark, root).latest.popularity
    features = score_features(pop)
    labelled = features.where(F.col("imdb_score").between(0, 10))
    train = labelled.where(~is_holdout()).persist()
    model = train_score_model(train)
    out = model.transform(features).select("id", F.col("prediction").alias("predicted_score"))
    train.unpersist()
    return out
