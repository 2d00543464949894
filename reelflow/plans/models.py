"""The stage and fact models of the catalogue.

Stages clean raw rows; facts derive analytics tables from the stages. Each model is
a plain function from DataFrames to a DataFrame, so Catalyst sees one plan from the
Parquet scan to the write: filters reach the scan, unused columns are pruned, and
aggregations run partial (map-side) before their shuffle.

`run_ts` is the time a build runs; every row it stamps carries that one value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.columns import (
    clean_list_text,
    round_to_long,
    safe_percent,
    split_pieces,
    upper_trim,
)
from reelflow.sources.tables import ts_literal

DETAIL_COLUMNS = (
    "id", "title", "type", "description", "release_year", "age_certification",
    "runtime_minutes", "genres", "production_countries", "seasons", "_loaded_at",
)
SCORE_COLUMNS = ("id", "imdb_id", "imdb_score", "imdb_votes", "tmdb_popularity", "tmdb_score")
POPULARITY_COLUMNS = (
    "id", "title", "type", "description", "release_year", "genres", "runtime_minutes",
    "age_certification", "imdb_id", "imdb_score", "imdb_votes", "tmdb_popularity",
    "tmdb_score", "_updated_at",
)
ACTOR_FACT_COLUMNS = ("genre", "actor_name", "total_performances", "_updated_at")
SHARE_COLUMNS = (
    "genre", "total_movies", "total_shows", "total_content", "movie_pct", "show_pct",
    "_updated_at",
)

# What identifies a row of each fact when a later build is merged into it.
FACT_KEYS: dict[str, tuple[str, ...]] = {
    "popularity_fact": ("id",),
    "actors_dominating_fact": ("genre", "actor_name"),
    "content_type_share_fact": ("genre",),
}
# Facts that are grouped by their key, so that no key has two rows.
AGGREGATED_FACTS = ("actors_dominating_fact", "content_type_share_fact")

# Roles kept by the credits stage, compared with the raw value exactly.
CREDIT_ROLES = ("ACTOR", "DIRECTOR")


# ---------------------------------------------------------------------------- stages

def show_details_stage(raw_titles: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed title details: rows with an id and a title, numbers cast, lists cleaned.

    No dedup: a title repeated in the raw file stays repeated.
    """
    rating = F.trim(F.col("age_certification"))
    return raw_titles.where(F.col("id").isNotNull() & F.col("title").isNotNull()).select(
        "id",
        "title",
        "type",
        "description",
        round_to_long("release_year").alias("release_year"),
        F.when(rating != "", rating).alias("age_certification"),
        round_to_long("runtime").alias("runtime_minutes"),
        clean_list_text("genres").alias("genres"),
        clean_list_text("production_countries").alias("production_countries"),
        round_to_long("seasons").alias("seasons"),
        ts_literal(run_ts).alias("_loaded_at"),
    )


def credit_lines(raw_credits: DataFrame) -> DataFrame:
    """Actor and director credits with an id and a name, normalised; repeated lines stay repeated.

    The role filter sees the raw value, so 'actor' and ' ACTOR' drop out rather than
    being normalised in. The character is part of the row and is kept verbatim.
    """
    return raw_credits.where(
        F.col("role").isin(*CREDIT_ROLES)
        & F.col("id").isNotNull()
        & F.col("name").isNotNull()
    ).select(
        "id",
        upper_trim("name").alias("name"),
        upper_trim("role").alias("role"),
        "character",
    )


def credits_stage(raw_credits: DataFrame) -> DataFrame:
    """The lines of `credit_lines` without repeats.

    Lines meet under their title's id, so a join with titles afterwards needn't move them again.
    """
    return credit_lines(raw_credits).repartition("id").distinct()


def scores_votes_stage(raw_titles: DataFrame) -> DataFrame:
    """Typed scores of every raw title with an id; missing scores stay NULL."""
    return raw_titles.where(F.col("id").isNotNull()).select(
        "id",
        F.nullif(F.col("imdb_id"), F.lit("")).alias("imdb_id"),
        F.col("imdb_score").cast("double").alias("imdb_score"),
        round_to_long("imdb_votes").alias("imdb_votes"),
        F.col("tmdb_popularity").cast("double").alias("tmdb_popularity"),
        F.col("tmdb_score").cast("double").alias("tmdb_score"),
    )


# ---------------------------------------------------------------------------- genre rows

def title_genres(details: DataFrame, *extra: str) -> DataFrame:
    """One row per title and genre piece: `id`, `genre`, `position` plus `extra` columns.

    Genres are split at every comma and each piece trimmed; empty and repeated pieces
    are kept, NULL genres give no row.
    """
    return details.where(F.col("genres").isNotNull()).select(
        "id", *extra, F.posexplode(split_pieces("genres")).alias("pos", "piece")
    ).select(
        "id", *extra, F.trim("piece").alias("genre"), (F.col("pos") + 1).cast("int").alias("position")
    )


# ---------------------------------------------------------------------------- facts

def popularity_fact(details: DataFrame, scores: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Title details with their scores; a title without scores keeps NULL scores.

    A left join on id, so an id present n times on both sides gives n * n rows.
    """
    d = details.select(
        "id", "title", "type", "description", "release_year", "genres",
        "runtime_minutes", "age_certification",
    )
    s = scores.select(*SCORE_COLUMNS)
    return d.join(s, "id", "left").select(
        *POPULARITY_COLUMNS[:-1], ts_literal(run_ts).alias("_updated_at")
    )


def actor_genre_counts(details: DataFrame, credits: DataFrame, role: str = "ACTOR") -> DataFrame:
    """(genre, name, n): joined (genre row, credit) pairs per genre and person of one role."""
    genres = title_genres(details).select("id", "genre")
    people = credits.where(F.col("role") == role).select("id", "name")
    return genres.join(people, "id").groupBy("genre", "name").agg(F.count(F.lit(1)).alias("n"))


def actors_dominating_fact(details: DataFrame, credits: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Acting performances per genre and actor: every credited character on every genre row."""
    return actor_genre_counts(details, credits).select(
        "genre",
        F.col("name").alias("actor_name"),
        F.col("n").alias("total_performances"),
        ts_literal(run_ts).alias("_updated_at"),
    )


def type_split(rows: DataFrame, key: str) -> DataFrame:
    """Movie, show and total counts with rounded shares per `key`.

    `rows` has a non-NULL `type`; a type other than exactly MOVIE or SHOW counts
    only in the total. The two shares are rounded separately.
    """
    counts = rows.groupBy(key).agg(
        F.count_if(F.col("type") == "MOVIE").alias("total_movies"),
        F.count_if(F.col("type") == "SHOW").alias("total_shows"),
        F.count(F.lit(1)).alias("total_content"),
    )
    return counts.select(
        key,
        "total_movies",
        "total_shows",
        "total_content",
        safe_percent("total_movies", "total_content").alias("movie_pct"),
        safe_percent("total_shows", "total_content").alias("show_pct"),
    )


def content_type_share_fact(details: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Each genre's split between movies and shows, from titles with a type."""
    rows = title_genres(details.where(F.col("type").isNotNull()), "type")
    return type_split(rows, "genre").withColumn("_updated_at", ts_literal(run_ts))
