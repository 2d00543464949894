"""Reading the raw load tables and choosing loads.

A load is the group of rows sharing one `_loaded_at`. Load times are few (one or
two a day) whatever the data volume, so listing them on the driver is bounded
metadata; the rows themselves never leave the executors. Selecting a load is an
equality filter on `_loaded_at`, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import MISSING_TOKENS, missing_to_null

# The fifteen columns of a titles file, in file order.
TITLE_COLUMNS: tuple[str, ...] = (
    "id",
    "title",
    "type",
    "description",
    "release_year",
    "age_certification",
    "runtime",
    "genres",
    "production_countries",
    "seasons",
    "imdb_id",
    "imdb_score",
    "imdb_votes",
    "tmdb_popularity",
    "tmdb_score",
)

# The four columns of a credits file, in file order.
CREDIT_COLUMNS: tuple[str, ...] = ("id", "name", "character", "role")


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ts_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the Python process time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def load_times(loads: DataFrame, column: str = "_loaded_at") -> list[_dt.datetime]:
    """Distinct load times in ascending order (a handful per day, never per row)."""
    rows = loads.select(column).distinct().where(F.col(column).isNotNull()).collect()
    return sorted(r[0] for r in rows)


def latest_load_time(loads: DataFrame, column: str = "_loaded_at") -> _dt.datetime | None:
    """Greatest load time, or None for an empty table."""
    return loads.agg(F.max(column)).first()[0]


def rows_of_load(loads: DataFrame, at: _dt.datetime | None, column: str = "_loaded_at") -> DataFrame:
    """The rows of the load stamped `at` (no rows when `at` is None)."""
    if at is None:
        return loads.where(F.lit(False))
    return loads.where(F.col(column) == ts_literal(at))


def raw_rows(rows: DataFrame, known: tuple[str, ...], tokens=MISSING_TOKENS) -> DataFrame:
    """Rows of a load as the loader stores them: every column of the feed, tokens as NULL.

    The `known` columns come first; columns that the feed has beyond them are kept.
    """
    others = [c for c in rows.columns if c.lower() not in (*known, "load_id", "_loaded_at")]
    text = {f.name for f in rows.schema if f.dataType.simpleString() == "string"}
    toks = list(tokens)
    return rows.select(
        "_loaded_at", *[missing_to_null(c, toks).alias(c) for c in known],
        *[(missing_to_null(c, toks) if c in text else F.col(c)).alias(c) for c in others],
    )


def raw_titles(title_rows: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw titles as the loader stores them: `_loaded_at` and the fifteen columns, tokens as NULL."""
    toks = list(tokens)
    return title_rows.select(
        "_loaded_at", *[missing_to_null(c, toks).alias(c) for c in TITLE_COLUMNS]
    )


def raw_credits(credit_rows: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw credits as the loader stores them: `_loaded_at` and the four columns, tokens as NULL."""
    toks = list(tokens)
    return credit_rows.select(
        "_loaded_at", *[missing_to_null(c, toks).alias(c) for c in CREDIT_COLUMNS]
    )


def raw_titles_snapshot(title_loads: DataFrame) -> DataFrame:
    """The raw titles table after truncate-and-reload: rows of the latest load only."""
    return raw_titles(rows_of_load(title_loads, latest_load_time(title_loads)))


def raw_credits_snapshot(credit_loads: DataFrame) -> DataFrame:
    """The raw credits table after truncate-and-reload: rows of the latest load only."""
    return raw_credits(rows_of_load(credit_loads, latest_load_time(credit_loads)))
