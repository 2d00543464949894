"""Catalogue reports built on the stage and fact tables of the latest loads.

Every report is one declarative plan. Top-k reports filter a `row_number` window,
which Spark plans with a map-side group limit so only k rows per group and map
task reach the shuffle. Distinct counts per group use Spark's distinct-aggregate
rewrite, which first shuffles on (group, value) so a group holding a large share of
the rows is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.columns import missing_to_null, split_pieces, upper_trim
from reelflow.plans import models
from reelflow.plans.context import Catalog
from reelflow.plans.sql_parts import nullify, pct, with_latest
from reelflow.sources import tables


def _pieces(column: str) -> Column:
    """Comma pieces of a column, each trimmed."""
    return F.transform(split_pieces(column), lambda p: F.trim(p))


def _nonempty_pieces(column: str) -> Column:
    return F.filter(_pieces(column), lambda p: p != "")


def genre_actor_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The top actors of each genre by performances, ties broken by name."""
    actors = Catalog(spark, root).latest.actors
    w = Window.partitionBy("genre").orderBy(F.desc("total_performances"), F.asc("actor_name"))
    return (
        actors.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("genre", F.col("rank").cast("int"), "actor_name", "total_performances")
    )


def genre_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Titles, rated titles and IMDB/TMDB score statistics per genre piece."""
    pop = Catalog(spark, root).latest.popularity
    rows = models.title_genres(pop, "imdb_score", "tmdb_score")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("imdb_score").alias("scored"),
        F.avg("imdb_score").alias("avg_imdb_score"),
        F.min("imdb_score").alias("min_imdb_score"),
        F.max("imdb_score").alias("max_imdb_score"),
        F.avg("tmdb_score").alias("avg_tmdb_score"),
    )


def country_genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per (production country, genre) listed together on a title."""
    d = Catalog(spark, root).latest.details.where(
        F.col("production_countries").isNotNull() & F.col("genres").isNotNull()
    )
    pairs = d.select(
        "id",
        F.explode(_nonempty_pieces("production_countries")).alias("country"),
        _nonempty_pieces("genres").alias("genre_list"),
    ).select("id", "country", F.explode("genre_list").alias("genre"))
    return pairs.groupBy("country", "genre").agg(F.countDistinct("id").alias("titles"))


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles each actor made with each director."""
    credits = models.credits_stage(Catalog(spark, root).raw_credits_latest)
    actors = credits.where(F.col("role") == "ACTOR").select("id", F.col("name").alias("actor_name")).distinct()
    directors = credits.where(F.col("role") == "DIRECTOR").select(
        "id", F.col("name").alias("director_name")
    ).distinct()
    return actors.join(directors, "id").groupBy("actor_name", "director_name").agg(
        F.count(F.lit(1)).alias("titles")
    )


def person_credit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per credited person: titles, acting and directing titles, characters, release-year span."""
    cat = Catalog(spark, root)
    credits, details = cat.latest.credits, cat.latest.details
    # Each title of a person is one row before anything is counted, so no task holds sets of ids.
    by_title = credits.groupBy("name", "id").agg(
        F.max(F.col("role") == "ACTOR").alias("acted"), F.max(F.col("role") == "DIRECTOR").alias("directed")
    )
    years = details.groupBy("id").agg(F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"))
    titles = by_title.join(years, "id", "left").groupBy("name").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if("acted").alias("acting_titles"),
        F.count_if("directed").alias("directing_titles"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
    )
    characters = credits.where(F.col("character").isNotNull()).select("name", "character").distinct().groupBy("name").agg(
        F.count(F.lit(1)).alias("characters")
    )
    return titles.join(characters, "name", "left").select(
        "name", "titles", "acting_titles", "directing_titles", F.coalesce("characters", F.lit(0)).alias("characters"),
        "first_year", "last_year",
    )


def name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Normalised names written more than one way in the raw credits."""
    raw = Catalog(spark, root).raw_credits_latest.where(F.col("name").isNotNull())
    return (
        raw.groupBy(upper_trim("name").alias("normalised_name"))
        .agg(F.countDistinct("name").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") > 1)
    )


def _single_lines(title_loads: DataFrame, at, value: str) -> DataFrame:
    """Per id with exactly one line in the load stamped `at`: its title and `value` (tokens NULL)."""
    rows = tables.rows_of_load(title_loads, at).where(missing_to_null("id").isNotNull())
    return (
        rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(missing_to_null("title")).alias("title"),
            F.max(missing_to_null(value)).alias(value),
        )
        .where(F.col("lines") == 1)
        .drop("lines")
    )


def popularity_movers(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The titles whose TMDB popularity changed most between the two latest loads."""
    cat = Catalog(spark, root)
    prev = _single_lines(cat.title_loads, cat.previous_time, "tmdb_popularity").select(
        "id", F.col("tmdb_popularity").cast("double").alias("previous_popularity")
    )
    last = _single_lines(cat.title_loads, cat.latest_time, "tmdb_popularity").select(
        "id", "title", F.col("tmdb_popularity").cast("double").alias("latest_popularity")
    )
    moves = (
        last.join(prev, "id")
        .where(F.col("previous_popularity").isNotNull() & F.col("latest_popularity").isNotNull())
        .withColumn("change", F.col("latest_popularity") - F.col("previous_popularity"))
    )
    order = [F.desc(F.abs("change")), F.asc("id")]
    best = moves.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "title", "previous_popularity", "latest_popularity", "change",
    )


def score_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a title's IMDB score between consecutive loads (NULL-safe)."""
    cat = Catalog(spark, root)
    times = cat.load_times
    order = spark.createDataFrame(
        [(t, times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)],
        "_loaded_at timestamp_ntz, next_loaded_at timestamp_ntz",
    )
    lines = (
        cat.title_loads.where(missing_to_null("id").isNotNull())
        .groupBy("_loaded_at", "id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max(missing_to_null("imdb_score")).alias("score"))
        .where(F.col("lines") == 1)
        .select("_loaded_at", "id", F.col("score").cast("double").alias("score"))
    )
    old = lines.join(F.broadcast(order), "_loaded_at").select(
        "id", F.col("_loaded_at").alias("from_loaded_at"),
        F.col("next_loaded_at").alias("to_loaded_at"), F.col("score").alias("old_score"),
    )
    new = lines.select("id", F.col("_loaded_at").alias("to_loaded_at"), F.col("score").alias("new_score"))
    return old.join(new, ["id", "to_loaded_at"]).where(
        ~F.col("old_score").eqNullSafe(F.col("new_score"))
    ).select("id", "from_loaded_at", "to_loaded_at", "old_score", "new_score")


def top_titles_by_popularity(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most popular movies and shows by TMDB popularity."""
    pop = Catalog(spark, root).latest.popularity.where(
        F.col("type").isin("MOVIE", "SHOW") & F.col("tmdb_popularity").isNotNull()
    )
    w = Window.partitionBy("type").orderBy(F.desc("tmdb_popularity"), F.asc("id"), F.asc("title"))
    return (
        pop.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("type", F.col("rank").cast("int"), "id", "title", "tmdb_popularity", "imdb_score")
    )


def type_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Movies and shows per release decade with rounded shares."""
    d = Catalog(spark, root).latest.details.where(
        F.col("type").isNotNull() & F.col("release_year").isNotNull()
    )
    rows = d.select("type", (F.floor(F.col("release_year") / 10) * 10).cast("long").alias("decade"))
    return models.type_split(rows, "decade")


def runtime_by_genre_type(spark: SparkSession, root: str) -> DataFrame:
    """Runtime statistics per genre piece and content type."""
    d = Catalog(spark, root).latest.details.where(F.col("type").isNotNull())
    rows = models.title_genres(d, "type", "runtime_minutes")
    return rows.groupBy("genre", "type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("runtime_minutes").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )


def certification_mix(spark: SparkSession, root: str) -> DataFrame:
    """Titles per content type and age certification (NULL is its own group)."""
    d = Catalog(spark, root).latest.details
    return d.groupBy("type", "age_certification").agg(F.count(F.lit(1)).alias("titles"))


def duplicate_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised title and release year pairs shared by two or more distinct ids."""
    d = Catalog(spark, root).latest.details.where(F.col("release_year").isNotNull())
    return (
        d.groupBy(upper_trim("title").alias("norm_title"), "release_year")
        .agg(F.countDistinct("id").alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles for each pair of different genres listed together.

    Pairs are generated inside each row from its own distinct genres, so the work per
    title is bounded by the genre vocabulary and no join is needed.
    """
    d = Catalog(spark, root).latest.details.where(F.col("genres").isNotNull())
    genres = F.array_distinct(_nonempty_pieces("genres"))
    pairs = F.flatten(
        F.transform(
            genres,
            lambda a: F.transform(
                F.filter(genres, lambda b: b > a),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        d.select("id", F.explode(pairs).alias("p"))
        .groupBy("p.genre_a", "p.genre_b")
        .agg(F.countDistinct("id").alias("titles"))
    )


def director_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Directing credits per genre and director, the counterpart of the actor fact."""
    cat = Catalog(spark, root)
    counts = models.actor_genre_counts(cat.latest.details, cat.latest.credits, role="DIRECTOR")
    return counts.select("genre", F.col("name").alias("director_name"), F.col("n").alias("directed"))


def orphan_credits(spark: SparkSession, root: str) -> DataFrame:
    """Stage credits whose title id matches no title detail."""
    cat = Catalog(spark, root)
    return cat.latest.credits.join(cat.latest.details.select("id"), "id", "left_anti")


def _load_audit(df: DataFrame, name: str) -> DataFrame:
    valid_id = missing_to_null("id")
    stats = df.groupBy("_loaded_at").agg(
        F.max("load_id").alias("load_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid_id.isNull()).alias("null_ids"),
        F.countDistinct(valid_id).alias("distinct_ids"),
    )
    distinct_lines = df.distinct().groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("distinct_lines"))
    return stats.join(distinct_lines, "_loaded_at").select(
        F.lit(name).alias("table_name"), "_loaded_at", "load_id", "rows", "null_ids", "distinct_ids",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_lines"),
    )


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per load of each raw table: rows, missing ids, distinct ids and repeated lines."""
    cat = Catalog(spark, root)
    return _load_audit(cat.title_loads, "title_loads").unionByName(
        _load_audit(cat.credit_loads, "credit_loads")
    )


def late_load_detection(spark: SparkSession, root: str) -> DataFrame:
    """Flag loads that retried an already loaded batch or ran over a day after the batch date."""
    cat = Catalog(spark, root)
    loads = (
        cat.title_loads.select("load_id", "_loaded_at")
        .unionByName(cat.credit_loads.select("load_id", "_loaded_at"))
        .distinct()
    )
    first = Window.partitionBy("load_id")
    midnight = F.to_timestamp_ntz(F.col("load_id"), F.lit("yyyy-MM-dd"))
    delay = F.timestamp_diff("SECOND", midnight, F.col("_loaded_at"))
    return loads.select(
        "load_id",
        "_loaded_at",
        delay.alias("delay_seconds"),
        F.when(F.col("_loaded_at") > F.min("_loaded_at").over(first), "retry")
        .when(delay > 86400, "late")
        .otherwise("on_time")
        .alias("status"),
    )


def stratified_title_sample(spark: SparkSession, root: str, fraction: float = 0.1,
                            seed: int = 20260301) -> DataFrame:
    """Keep each title detail independently with probability `fraction`.

    An independent draw per row samples every content type (NULL included) at the same
    rate, so each type's share of the sample matches its share of the stage.
    """
    return Catalog(spark, root).latest.details.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_distinct_actors_per_genre(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per genre (1% relative standard deviation)."""
    actors = Catalog(spark, root).latest.actors
    return actors.groupBy("genre").agg(
        F.approx_count_distinct("actor_name", rsd).cast("double").alias("approx_actors")
    )


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile IMDB score per genre (rank error n/accuracy)."""
    pop = Catalog(spark, root).latest.popularity.where(F.col("imdb_score").isNotNull())
    rows = models.title_genres(pop, "imdb_score")
    q = F.percentile_approx("imdb_score", [0.5, 0.9], accuracy)
    return rows.groupBy("genre").agg(q.alias("q")).select(
        "genre", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


GENRE_ACTOR_RANKING_SQL = with_latest("""
SELECT genre, CAST(rank AS INTEGER) AS rank, actor_name, total_performances FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY total_performances DESC, actor_name) AS rank
  FROM actors) WHERE rank <= 10""")

GENRE_SCORE_SUMMARY_SQL = with_latest("""
SELECT trim(u.piece) AS genre, CAST(count(*) AS BIGINT) AS titles, CAST(count(p.imdb_score) AS BIGINT) AS scored,
       avg(p.imdb_score) AS avg_imdb_score, min(p.imdb_score) AS min_imdb_score,
       max(p.imdb_score) AS max_imdb_score, avg(p.tmdb_score) AS avg_tmdb_score
FROM (SELECT * FROM popularity WHERE genres IS NOT NULL) p, unnest(string_split(p.genres, ',')) AS u(piece)
GROUP BY 1""")

COUNTRY_GENRE_MATRIX_SQL = with_latest("""
SELECT country, genre, CAST(count(DISTINCT id) AS BIGINT) AS titles FROM (
  SELECT d.id, trim(c.piece) AS country, trim(g.piece) AS genre
  FROM (SELECT * FROM details WHERE production_countries IS NOT NULL AND genres IS NOT NULL) d,
       unnest(string_split(d.production_countries, ',')) AS c(piece),
       unnest(string_split(d.genres, ',')) AS g(piece))
WHERE country <> '' AND genre <> '' GROUP BY country, genre""")

ACTOR_DIRECTOR_PAIRS_SQL = with_latest("""
SELECT a.name AS actor_name, d.name AS director_name, CAST(count(DISTINCT a.id) AS BIGINT) AS titles
FROM credits a JOIN credits d ON a.id = d.id
WHERE a.role = 'ACTOR' AND d.role = 'DIRECTOR' GROUP BY a.name, d.name""")

PERSON_CREDIT_SUMMARY_SQL = with_latest("""
SELECT c.name, c.titles, c.acting_titles, c.directing_titles, c.characters, y.first_year, y.last_year
FROM (SELECT name, CAST(count(DISTINCT id) AS BIGINT) AS titles,
             CAST(count(DISTINCT CASE WHEN role = 'ACTOR' THEN id END) AS BIGINT) AS acting_titles,
             CAST(count(DISTINCT CASE WHEN role = 'DIRECTOR' THEN id END) AS BIGINT) AS directing_titles,
             CAST(count(DISTINCT character) AS BIGINT) AS characters
      FROM credits GROUP BY name) c
LEFT JOIN (SELECT cr.name, min(d.release_year) AS first_year, max(d.release_year) AS last_year
           FROM (SELECT DISTINCT name, id FROM credits) cr JOIN details d ON cr.id = d.id
           WHERE d.release_year IS NOT NULL GROUP BY cr.name) y ON c.name = y.name""")

NAME_SPELLING_VARIANTS_SQL = with_latest("""
SELECT upper(trim(name)) AS normalised_name, CAST(count(DISTINCT name) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_credits WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT name) > 1""")

_LOADS_CTES = f"""
WITH loads AS (SELECT DISTINCT _loaded_at FROM title_loads),
ordered AS (SELECT _loaded_at, lead(_loaded_at) OVER (ORDER BY _loaded_at) AS next_loaded_at,
                   row_number() OVER (ORDER BY _loaded_at DESC) AS back FROM loads),
lines AS (
  SELECT _loaded_at, {nullify('id')} AS id, {nullify('title')} AS title,
         {nullify('tmdb_popularity')} AS tmdb_popularity, {nullify('imdb_score')} AS imdb_score
  FROM title_loads),
single AS (
  SELECT _loaded_at, id, max(title) AS title, CAST(max(tmdb_popularity) AS DOUBLE) AS pop,
         CAST(max(imdb_score) AS DOUBLE) AS score
  FROM lines WHERE id IS NOT NULL GROUP BY _loaded_at, id HAVING count(*) = 1)
"""

POPULARITY_MOVERS_SQL = _LOADS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, id) AS INTEGER) AS rank,
       id, title, previous_popularity, latest_popularity, change FROM (
  SELECT l.id, l.title, p.pop AS previous_popularity, l.pop AS latest_popularity, l.pop - p.pop AS change
  FROM single l JOIN single p ON l.id = p.id
  WHERE l._loaded_at = (SELECT _loaded_at FROM ordered WHERE back = 1)
    AND p._loaded_at = (SELECT _loaded_at FROM ordered WHERE back = 2)
    AND l.pop IS NOT NULL AND p.pop IS NOT NULL)
ORDER BY abs(change) DESC, id LIMIT 100"""

SCORE_CHANGE_LOG_SQL = _LOADS_CTES + """
SELECT a.id, a._loaded_at AS from_loaded_at, b._loaded_at AS to_loaded_at,
       a.score AS old_score, b.score AS new_score
FROM single a JOIN ordered o ON a._loaded_at = o._loaded_at
JOIN single b ON b.id = a.id AND b._loaded_at = o.next_loaded_at
WHERE a.score IS DISTINCT FROM b.score"""

TOP_TITLES_BY_POPULARITY_SQL = with_latest("""
SELECT type, CAST(rank AS INTEGER) AS rank, id, title, tmdb_popularity, imdb_score FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY tmdb_popularity DESC, id, title) AS rank
  FROM popularity WHERE type IN ('MOVIE', 'SHOW') AND tmdb_popularity IS NOT NULL)
WHERE rank <= 20""")

TYPE_SHARE_BY_DECADE_SQL = with_latest(f"""
SELECT decade, total_movies, total_shows, total_content,
       {pct('total_movies', 'total_content')} AS movie_pct, {pct('total_shows', 'total_content')} AS show_pct
FROM (SELECT CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade,
             CAST(count_if(type = 'MOVIE') AS BIGINT) AS total_movies,
             CAST(count_if(type = 'SHOW') AS BIGINT) AS total_shows, CAST(count(*) AS BIGINT) AS total_content
      FROM details WHERE type IS NOT NULL AND release_year IS NOT NULL GROUP BY 1)""")

RUNTIME_BY_GENRE_TYPE_SQL = with_latest("""
SELECT trim(u.piece) AS genre, d.type, CAST(count(*) AS BIGINT) AS titles, avg(d.runtime_minutes) AS avg_runtime,
       min(d.runtime_minutes) AS min_runtime, max(d.runtime_minutes) AS max_runtime
FROM (SELECT * FROM details WHERE genres IS NOT NULL AND type IS NOT NULL) d,
     unnest(string_split(d.genres, ',')) AS u(piece)
GROUP BY 1, 2""")

CERTIFICATION_MIX_SQL = with_latest("""
SELECT type, age_certification, CAST(count(*) AS BIGINT) AS titles FROM details GROUP BY ALL""")

DUPLICATE_TITLE_CANDIDATES_SQL = with_latest("""
SELECT upper(trim(title)) AS norm_title, release_year, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       min(id) AS min_id, max(id) AS max_id
FROM details WHERE release_year IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2""")

GENRE_COOCCURRENCE_SQL = with_latest("""
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(DISTINCT a.id) AS BIGINT) AS titles
FROM (SELECT DISTINCT d.rid, d.id, trim(u.piece) AS genre
      FROM (SELECT *, row_number() OVER () AS rid FROM details WHERE genres IS NOT NULL) d,
           unnest(string_split(d.genres, ',')) AS u(piece)) a
JOIN (SELECT DISTINCT d.rid, d.id, trim(u.piece) AS genre
      FROM (SELECT *, row_number() OVER () AS rid FROM details WHERE genres IS NOT NULL) d,
           unnest(string_split(d.genres, ',')) AS u(piece)) b
  ON a.rid = b.rid AND a.genre < b.genre
WHERE a.genre <> '' AND b.genre <> '' GROUP BY 1, 2""")

DIRECTOR_GENRE_PROFILE_SQL = with_latest("""
SELECT g.genre, c.name AS director_name, CAST(count(*) AS BIGINT) AS directed
FROM genre_rows g JOIN credits c ON g.id = c.id WHERE c.role = 'DIRECTOR' GROUP BY 1, 2""")

ORPHAN_CREDITS_SQL = with_latest("""
SELECT * FROM credits c WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.id = c.id)""")

LOAD_RECONCILIATION_SQL = f"""
WITH audit AS (
  SELECT 'title_loads' AS table_name, _loaded_at, max(load_id) AS load_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if({nullify('id')} IS NULL) AS BIGINT) AS null_ids,
         CAST(count(DISTINCT {nullify('id')}) AS BIGINT) AS distinct_ids
  FROM title_loads GROUP BY _loaded_at
  UNION ALL
  SELECT 'credit_loads', _loaded_at, max(load_id), CAST(count(*) AS BIGINT),
         CAST(count_if({nullify('id')} IS NULL) AS BIGINT), CAST(count(DISTINCT {nullify('id')}) AS BIGINT)
  FROM credit_loads GROUP BY _loaded_at),
lines AS (
  SELECT 'title_loads' AS table_name, _loaded_at, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM title_loads) GROUP BY _loaded_at
  UNION ALL
  SELECT 'credit_loads', _loaded_at, CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT * FROM credit_loads) GROUP BY _loaded_at)
SELECT a.table_name, a._loaded_at, a.load_id, a.rows, a.null_ids, a.distinct_ids, a.rows - l.n AS repeated_lines
FROM audit a JOIN lines l USING (table_name, _loaded_at)"""

LATE_LOAD_DETECTION_SQL = """
WITH loads AS (SELECT DISTINCT load_id, _loaded_at FROM
  (SELECT load_id, _loaded_at FROM title_loads UNION ALL SELECT load_id, _loaded_at FROM credit_loads))
SELECT load_id, _loaded_at,
       CAST(date_diff('second', CAST(load_id AS TIMESTAMP), _loaded_at) AS BIGINT) AS delay_seconds,
       CASE WHEN _loaded_at > min(_loaded_at) OVER (PARTITION BY load_id) THEN 'retry'
            WHEN date_diff('second', CAST(load_id AS TIMESTAMP), _loaded_at) > 86400 THEN 'late'
            ELSE 'on_time' END AS status
FROM loads"""


def frequent_values(rows: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """(value, count): values on at least `share` of the rows, with counts within `error` of the rows.

    One pass with Spark's frequent-items sketch, which errs by at most 3.5 rows in as many as it
    has places for. No value below `share` - 2 * `error` is reported.
    """
    tracked, most = math.ceil(3.5 / error), math.ceil(1 / (share - 2 * error))
    top = F.expr(f"approx_top_k(`{column}`, {most}, {tracked})")
    found = rows.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (share - error)).select(
        F.col("item").alias("value"), "count"
    )


def approx_top_people(spark: SparkSession, root: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """People credited on at least 1% of stage credits, counted in one pass within 0.05%."""
    credits = models.credits_stage(Catalog(spark, root).raw_credits_latest)
    found = frequent_values(credits, "name", share, error)
    return found.select(F.col("value").alias("name"), F.col("count").cast("double").alias("approx_credits"))
