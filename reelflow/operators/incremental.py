"""Incremental maintenance of fact tables: delta selection and merge upsert.

A merge replaces every target row whose key occurs in the delta and inserts new keys;
it never deletes. In general it is a left-anti join of the target against the delta's distinct
keys followed by a union with the delta, so Spark shuffles keys, not whole rows, for
the anti join when the delta is small, and AQE turns the key side into a broadcast
when its measured size allows it. NULL keys never match, as in SQL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.columns import split_pieces
from reelflow.sources.tables import ts_literal


def merge_upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str], *, unique: bool = False) -> DataFrame:
    """Target rows whose key is not in the delta, plus all delta rows.

    Keys are compared column by column (a composite key is never concatenated, so a
    separator inside a value cannot make two keys collide). A delta key with several
    rows replaces all target rows of that key with all of its rows. `unique` says that
    neither table has a key twice; then both are matched row by row, and a delta that is
    dear to compute is computed once instead of once for its keys and once for its rows.
    """
    keys = list(keys)
    if target is None:
        return delta
    if unique:
        rest = F.struct(*[c for c in target.columns if c not in keys])
        both = target.select(*keys, rest.alias("_old")).join(delta.select(*keys, rest.alias("_new")), keys, "full_outer")
        row = both.withColumn("_row", F.coalesce("_new", "_old"))
        return row.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in target.columns])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    delta_keys = delta.select(*keys).where(present).distinct()
    kept = target.join(delta_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def high_water_mark(target: DataFrame | None, stamp: str = "_updated_at") -> _dt.datetime | None:
    """The target's latest stamp; None when there is no target or it is empty."""
    if target is None:
        return None
    return target.agg(F.max(stamp)).first()[0]


def after_high_water(rows: DataFrame, mark: _dt.datetime | None, stamp: str = "_loaded_at") -> DataFrame:
    """Rows stamped strictly after `mark` (all rows when there is no mark)."""
    if mark is None:
        return rows
    return rows.where(F.col(stamp) > ts_literal(mark))


def keys_after_high_water(rows: DataFrame, mark: _dt.datetime | None, key: str = "id",
                          stamp: str = "_loaded_at") -> DataFrame:
    """Distinct keys having at least one row stamped strictly after `mark`."""
    return after_high_water(rows, mark, stamp).select(key).where(F.col(key).isNotNull()).distinct()


def list_pieces(rows: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct trimmed comma pieces of a list column (NULL lists give none)."""
    return (
        rows.where(F.col(column).isNotNull())
        .select(F.explode(split_pieces(column)).alias("piece"))
        .select(F.trim("piece").alias(alias))
        .distinct()
    )


def recent_keys(target: DataFrame, keys: Sequence[str], run_ts: _dt.datetime,
                lookback: Column | None = None, stamp: str = "_updated_at") -> DataFrame:
    """Target keys updated strictly after `run_ts` minus the lookback (one day by default)."""
    window = lookback if lookback is not None else F.expr("INTERVAL 1 DAY")
    return target.where(F.col(stamp) > ts_literal(run_ts) - window).select(*keys).distinct()
