"""The catalogue as one nested JSON record per title, for apps that show whole titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import split_pieces
from reelflow.plans.context import Catalog
from reelflow.plans.sql_parts import with_latest
from reelflow.session import fresh_run_folder

SCORES = ("imdb_score", "imdb_votes", "tmdb_popularity", "tmdb_score")
PLAIN = ("id", "title", "type", "description", "release_year", "age_certification", "runtime_minutes", "seasons", *SCORES)
ACTORS = "array<struct<name:string,characters:array<string>>>"


def _listed(column: str) -> Column:
    """The pieces of a comma list, each once, in the order first listed; never NULL."""
    pieces = F.filter(F.transform(split_pieces(column), lambda p: F.trim(p)), lambda p: p != "")
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def ambiguous_ids(details: DataFrame, scores: DataFrame) -> DataFrame:
    """(id): the ids whose rows differ within either stage; equal repeated rows are no difference."""
    several = [
        stage.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select("id")
        for stage in (details, scores)
    ]
    return several[0].unionByName(several[1]).distinct()


def build_documents(details: DataFrame, scores: DataFrame, credits: DataFrame) -> DataFrame:
    """One record for each id of `details` that is not ambiguous, with its ratings, lists, directors and cast.

    A title's whole cast ends up in its record; repeated credits are merged before that.
    """
    people = (
        credits.where(F.col("name") != "").groupBy("id", "role", "name").agg(F.sort_array(F.collect_set("character")).alias("characters"))
        .groupBy("id").agg(
            F.sort_array(F.collect_list(F.when(F.col("role") == "DIRECTOR", F.col("name")))).alias("directors"),
            F.sort_array(F.collect_list(F.when(F.col("role") == "ACTOR", F.struct("name", "characters")))).alias("actors"),
        )
    )
    return (
        details.distinct().join(ambiguous_ids(details, scores), "id", "left_anti")
        .join(scores.select("id", *SCORES).distinct(), "id", "left").join(people, "id", "left")
        .select(
            *PLAIN, _listed("genres").alias("genres"), _listed("production_countries").alias("countries"),
            F.coalesce("directors", F.array().cast("array<string>")).alias("directors"),
            F.coalesce("actors", F.array().cast(ACTORS)).alias("actors"),
        )
    )


def publish_documents(details: DataFrame, scores: DataFrame, credits: DataFrame, folder: str) -> DataFrame:
    """Write the records to `folder`/titles as JSON lines and the rows of ambiguous ids to `folder`/quarantine; the records."""
    documents = build_documents(details, scores, credits)
    documents.write.json(f"{folder}/titles")
    unclear = ambiguous_ids(details, scores)
    for name, stage in (("details", details), ("scores", scores)):
        stage.join(unclear, "id", "left_semi").write.parquet(f"{folder}/quarantine/{name}")
    return details.sparkSession.read.schema(documents.schema).json(f"{folder}/titles")


def title_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the titles of the latest loads as JSON and read the records back."""
    latest = Catalog(spark, root).latest
    return publish_documents(latest.details, latest.scores, latest.credits, fresh_run_folder(spark, "title-documents"))


def _listed_sql(column: str) -> str:
    pieces = f"list_filter(list_transform(string_split({column}, ','), lambda p: trim(p)), lambda p: p <> '')"
    return f"coalesce(list_filter({pieces}, lambda p, i: list_position({pieces}, p) = i), [])"


TITLE_DOCUMENTS_SQL = with_latest(f""", latest_credits AS (
  SELECT DISTINCT id, upper(trim(name)) AS name, role, character FROM credits),
one AS (SELECT id FROM (SELECT DISTINCT * FROM details) GROUP BY id HAVING count(*) = 1
        INTERSECT SELECT id FROM (SELECT DISTINCT * FROM scores) GROUP BY id HAVING count(*) = 1),
parts AS (SELECT id, role, name, coalesce(list(DISTINCT character ORDER BY character) FILTER (character IS NOT NULL), []) AS characters
          FROM latest_credits WHERE name <> '' GROUP BY ALL),
people AS (SELECT id, list(name ORDER BY name) FILTER (role = 'DIRECTOR') AS directors,
                  list({{'name': name, 'characters': characters}} ORDER BY name) FILTER (role = 'ACTOR') AS actors FROM parts GROUP BY id)
SELECT d.id, title, type, description, release_year, age_certification, runtime_minutes, seasons, {', '.join(SCORES)},
       {_listed_sql('genres')} AS genres, {_listed_sql('production_countries')} AS countries,
       coalesce(directors, []) AS directors, coalesce(actors, []) AS actors
FROM (SELECT DISTINCT * FROM details) d JOIN one USING (id) JOIN (SELECT DISTINCT * FROM scores) s USING (id) LEFT JOIN people USING (id)""")
