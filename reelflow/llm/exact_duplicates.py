"""Exact deduplication that survives a text with millions of copies.

Copies are combined in three steps, each grouping by digest *and* full text:

1. inside each task, before anything moves (the partial half of Spark's aggregation);
2. across tasks, where the digests that hold a large share of all rows are spread over
   salts, so no task receives a whole hot group;
3. across the salts of those hot digests, one row per salt.

Two texts with one digest therefore stay two groups. They are also told apart when rows
look up their group: a digest that stands for several texts is looked up by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import ascii_lower
from reelflow.session import stored


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def label_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    normalise: Callable[[Column], Column] = ascii_lower, digest: Callable[[Column], Column] = sha256,
    hot_share: float = 0.001, salts: int = 32,
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest): the group of equal texts each row is in.

    Texts are equal when `normalise` makes them identical; a null text counts as empty.
    The row with the largest id stays. One row comes back for each row given. Null ids
    lose to any other id; a group with null ids only keeps all of them, as rows that
    share the winning id are all kept. Other columns are ignored, whatever their names.
    An empty table gives an empty result.

    A digest is hot when it holds over `hot_share` of all rows, so there are at most
    1 / `hot_share` of them and they can be broadcast.
    """
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    return _labels(docs.select(F.col(id_col).alias("id"), text.alias("text")), digest, hot_share, salts).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "digest"
    )


def _labels(rows: DataFrame, digest: Callable[[Column], Column], hot_share: float, salts: int) -> DataFrame:
    """The labels of rows (id, text), with a second hash of the text, `mark`, for digests that collide."""
    rows = rows.select("id", "text", digest(F.col("text")).alias("digest"), F.xxhash64("text").alias("mark"))
    total = rows.count()
    hot = (
        rows.groupBy("digest").count().where(F.col("count") > max(1.0, hot_share * total))
        .select("digest", F.lit(True).alias("hot"))
    )
    salted = rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "salt", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(salts)) + 1).otherwise(F.lit(0))
    )
    merged = salted.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = (
        merged.where("salt = 0").select("digest", "text", "keep_id", F.col("n").alias("group_size"))
        .unionByName(
            merged.where("salt > 0").groupBy("digest", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        )
    )
    winners = stored(groups.drop("text"), "exact-groups")
    shared = winners.groupBy("digest").count().where("count > 1").select("digest")
    found = rows.select("id", "digest", "mark").join(winners, "digest")
    if not shared.isEmpty():
        by_text = rows.join(shared, "digest", "left_semi").join(groups, ["digest", "text"]).drop("text")
        found = found.join(shared, "digest", "left_anti").unionByName(by_text)
    return found.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "mark"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    normalise: Callable[[Column], Column] = ascii_lower, digest: Callable[[Column], Column] = sha256,
    hot_share: float = 0.001, salts: int = 32,
) -> DataFrame:
    """The rows of `docs` that stay, with all their columns: one for each text.

    Rows are told apart by id and text, so texts that share an id, or have none, are
    judged each by itself. Rows that repeat an id with an equal text are one document and
    leave one row.
    """
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    labels = _labels(docs.select(F.col(id_col).alias("id"), text.alias("text")), digest, hot_share, salts)
    labels = labels.select(F.struct("id", "digest", "mark").alias("_row"), "kept")
    lost = stored(labels.where("NOT kept").select("_row").distinct(), "exact-lost")
    row = F.struct(F.col(id_col).alias("id"), digest(text).alias("digest"), F.xxhash64(text).alias("mark"))
    left = docs.withColumn("_row", row).join(lost, "_row", "left_anti")
    repeated = stored(labels.where("kept").groupBy("_row").count().where("count > 1").select("_row"), "exact-repeated")
    if not repeated.isEmpty():
        once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(once)
    return left.select(*docs.columns)
