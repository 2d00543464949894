"""Comparing and versioning full snapshots of a keyed table across loads.

Lines are compared whole (every column, NULL equal to NULL) by grouping on all
columns, never by hashing, so equality is exact. Per-key work is bounded by the
number of loads, not by the data: windows over a key only ever see one summary row
per load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def load_index(spark: SparkSession, times: Sequence[_dt.datetime]) -> DataFrame:
    """(_loaded_at, load_idx, next_loaded_at) for the ordered load times (a tiny table)."""
    rows = [(t, i, times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "_loaded_at timestamp_ntz, load_idx int, next_loaded_at timestamp_ntz")


def snapshot_changes(previous: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, status, changed_columns) for keys inserted, deleted or updated between two snapshots.

    A key is updated when its multiset of lines differs. `changed_columns` counts the
    columns that differ (NULL-safe) when the key has exactly one line on each side.
    """
    cols = list(columns)
    both = previous.select(*cols, F.lit(0).alias("side")).unionByName(
        latest.select(*cols, F.lit(1).alias("side"))
    )
    lines = both.groupBy(*cols).agg(
        F.count_if(F.col("side") == 0).alias("p"), F.count_if(F.col("side") == 1).alias("l")
    )
    per_key = lines.groupBy(key).agg(
        F.sum("p").alias("p_lines"),
        F.sum("l").alias("l_lines"),
        F.max((F.col("p") != F.col("l")).cast("int")).alias("differs"),
    )
    status = (
        F.when(F.col("p_lines") == 0, "inserted")
        .when(F.col("l_lines") == 0, "deleted")
        .when(F.col("differs") == 1, "updated")
    )
    changed = per_key.select(key, status.alias("status"), "p_lines", "l_lines").where(F.col("status").isNotNull())

    others = [c for c in cols if c != key]
    one_prev = lines.where((F.col("p") == 1) & (F.col("l") == 0)).select(
        key, *[F.col(c).alias(f"p_{c}") for c in others]
    )
    one_last = lines.where((F.col("p") == 0) & (F.col("l") == 1)).select(
        key, *[F.col(c).alias(f"l_{c}") for c in others]
    )
    differing = sum(
        (~F.col(f"p_{c}").eqNullSafe(F.col(f"l_{c}"))).cast("int") for c in others
    )
    single = changed.where(
        (F.col("status") == "updated") & (F.col("p_lines") == 1) & (F.col("l_lines") == 1)
    ).select(key)
    counts = single.join(one_prev, key).join(one_last, key).select(key, differing.cast("int").alias("changed_columns"))
    return changed.join(counts, key, "left").select(key, "status", "changed_columns")


def version_history(rows: DataFrame, times: Sequence[_dt.datetime], key: str,
                    columns: Sequence[str]) -> DataFrame:
    """Versions of each key across ordered loads (type-2 history).

    `rows` carries `_loaded_at` and `columns` (which include `key`). A version is a
    maximal run of consecutive loads where the key is present with the same set of
    distinct lines. Output: valid_from, valid_to (the first load after the run, NULL
    when the run reaches the latest load) and each distinct line of the version.
    """
    spark = rows.sparkSession
    cols = list(columns)
    idx = F.broadcast(load_index(spark, times))
    n = len(times)
    # Each distinct line with the set of loads holding it (at most one entry per load).
    lines = (
        rows.join(idx.select("_loaded_at", "load_idx"), "_loaded_at")
        .groupBy(*cols)
        .agg(F.collect_set("load_idx").alias("loads"))
    )
    # Loads where a line appears or disappears relative to the load before, found from
    # the line's own loads: a load whose predecessor lacks the line, and the load after
    # one whose successor lacks it. Work per line grows with its loads, not all loads.
    appears = F.filter("loads", lambda i: (i > 0) & ~F.array_contains("loads", i - 1))
    leaves = F.transform(
        F.filter("loads", lambda i: (i + 1 < n) & ~F.array_contains("loads", i + 1)), lambda i: i + 1
    )
    boundaries = lines.select(key, F.explode(F.concat(appears, leaves)).alias("load_idx")).distinct().withColumn(
        "changed", F.lit(True)
    )
    present = lines.select(key, F.explode("loads").alias("load_idx")).distinct()
    w = Window.partitionBy(key).orderBy("load_idx")
    flagged = (
        present.join(boundaries, [key, "load_idx"], "left")
        .withColumn("prev_idx", F.lag("load_idx").over(w))
        .withColumn(
            "starts",
            ((F.col("prev_idx").isNull()) | (F.col("prev_idx") != F.col("load_idx") - 1)
             | F.coalesce(F.col("changed"), F.lit(False))).cast("int"),
        )
        .withColumn("version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    versions = flagged.groupBy(key, "version").agg(
        F.min("load_idx").alias("first_idx"), F.max("load_idx").alias("last_idx")
    )
    bounds = versions.join(
        idx.select(F.col("load_idx").alias("first_idx"), F.col("_loaded_at").alias("valid_from")), "first_idx"
    ).join(
        idx.select(F.col("load_idx").alias("last_idx"), F.col("next_loaded_at").alias("valid_to")), "last_idx"
    )
    version_lines = lines.select(*cols, F.explode("loads").alias("first_idx"))
    return bounds.join(version_lines, [key, "first_idx"]).select("valid_from", "valid_to", *cols)
