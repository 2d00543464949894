"""Raw, stage and fact tables as jobs over a catalogue folder.

Each job takes `(spark, root)`, where `root` holds the load tables, builds its layer
from the latest loads, writes it as a new version of its table under the session's
shared folder and returns the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.plans import models
from reelflow.plans.context import Catalog
from reelflow.plans.sql_parts import with_latest
from reelflow.session import fresh_run_folder
from reelflow.sources.store import TableStore
from reelflow.sources.tables import raw_credits_snapshot as _raw_credits_snapshot
from reelflow.sources.tables import raw_titles_snapshot as _raw_titles_snapshot


def store_and_read(spark: SparkSession, name: str, df: DataFrame,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as table `name` in a fresh folder and return the committed table."""
    store = TableStore(spark, fresh_run_folder(spark, name), fresh=True)
    store.replace(name, df, partition_by=partition_by)
    return store.read(name)


def raw_titles_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles after the latest load, missing-value tokens read as NULL."""
    return _raw_titles_snapshot(Catalog(spark, root).title_loads)


def raw_credits_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Raw credits after the latest load, missing-value tokens read as NULL."""
    return _raw_credits_snapshot(Catalog(spark, root).credit_loads)


def show_details_stage(spark: SparkSession, root: str) -> DataFrame:
    """Typed title details of the latest load, stored as the stage table."""
    return store_and_read(spark, "show_details_stage", Catalog(spark, root).latest.details)


def credits_stage(spark: SparkSession, root: str) -> DataFrame:
    """Normalised, de-duplicated actor and director credits, stored as the stage table."""
    cat = Catalog(spark, root)
    return store_and_read(spark, "credits_stage", models.credits_stage(cat.raw_credits_latest))


def scores_votes_stage(spark: SparkSession, root: str) -> DataFrame:
    """Typed scores of the latest load, stored as the stage table."""
    return store_and_read(spark, "scores_votes_stage", Catalog(spark, root).latest.scores)


def popularity_fact(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the popularity fact from the latest load."""
    return store_and_read(spark, "popularity_fact", Catalog(spark, root).latest.popularity)


def actors_dominating_fact(spark: SparkSession, root: str) -> DataFrame:
    """Full build of acting performances per genre and actor from the latest loads."""
    return store_and_read(spark, "actors_dominating_fact", Catalog(spark, root).latest.actors)


def content_type_share_fact(spark: SparkSession, root: str) -> DataFrame:
    """Full build of each genre's movie and show split from the latest load."""
    return store_and_read(spark, "content_type_share_fact", Catalog(spark, root).latest.shares)


def title_genre_bridge(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and genre piece of the latest details, with its position."""
    details = Catalog(spark, root).latest.details
    return models.title_genres(details, "type").select("id", "type", "genre", "position")


RAW_TITLES_SNAPSHOT_SQL = with_latest("SELECT * FROM raw_titles")
RAW_CREDITS_SNAPSHOT_SQL = with_latest("SELECT _loaded_at, id, name, character, role FROM raw_credits")
SHOW_DETAILS_STAGE_SQL = with_latest("SELECT * FROM details")
CREDITS_STAGE_SQL = with_latest("SELECT * FROM credits")
SCORES_VOTES_STAGE_SQL = with_latest("SELECT * FROM scores")
POPULARITY_FACT_SQL = with_latest("SELECT * FROM popularity")
ACTORS_DOMINATING_FACT_SQL = with_latest("SELECT * FROM actors")
CONTENT_TYPE_SHARE_FACT_SQL = with_latest("SELECT * FROM shares")
TITLE_GENRE_BRIDGE_SQL = with_latest("SELECT id, type, genre, position FROM genre_rows")
