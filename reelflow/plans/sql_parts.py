"""Shared pieces of the DuckDB SQL that states what the layer queries return.

The SQL is written for DuckDB over views named after the load tables
(`title_loads`, `credit_loads`, `landed_files`, `quality_rules`). It restates each
model in plain SQL so tests can compare the Spark plans with an independent engine.
"""

from __future__ import annotations

from reelflow.functions.columns import LIST_PUNCTUATION, MISSING_TOKENS
from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKEN_LIST_SQL = ", ".join(_quote(t) for t in MISSING_TOKENS)


def nullify(column: str) -> str:
    return f"CASE WHEN {column} IN ({TOKEN_LIST_SQL}) THEN NULL ELSE {column} END"


def to_long(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) AS BIGINT)"


def clean_list(expr: str) -> str:
    return f"upper(trim(translate({expr}, {_quote(LIST_PUNCTUATION)}, '')))"


def pct(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} > 0 THEN "
            f"CAST((2000 * CAST({part} AS HUGEINT) + {whole}) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 10 END")


RAW_TITLE_COLUMNS_SQL = ", ".join(f"{nullify(c)} AS {c}" for c in TITLE_COLUMNS)
RAW_CREDIT_COLUMNS_SQL = ", ".join(f"{nullify(c)} AS {c}" for c in CREDIT_COLUMNS)

def load_ctes(sfx: str, time_sql: str) -> str:
    """CTEs for the raw load stamped `time_sql` and every model built from it.

    Names carry the suffix `sfx`: raw_titles{sfx}, details{sfx}, credits{sfx}, scores{sfx},
    genre_rows{sfx}, popularity{sfx}, actors{sfx}, shares{sfx}; the run time is t{sfx}.
    """
    return f"""
t{sfx} AS (SELECT {time_sql} AS t),
raw_titles{sfx} AS (
  SELECT _loaded_at, {RAW_TITLE_COLUMNS_SQL}
  FROM title_loads WHERE _loaded_at = (SELECT t FROM t{sfx})),
raw_credits{sfx} AS (
  SELECT _loaded_at, {RAW_CREDIT_COLUMNS_SQL}
  FROM credit_loads WHERE _loaded_at = (SELECT t FROM t{sfx})),
details{sfx} AS (
  SELECT id, title, type, description,
         {to_long('release_year')} AS release_year,
         nullif(trim(age_certification), '') AS age_certification,
         {to_long('runtime')} AS runtime_minutes,
         {clean_list('genres')} AS genres,
         {clean_list('production_countries')} AS production_countries,
         {to_long('seasons')} AS seasons,
         (SELECT t FROM t{sfx}) AS _loaded_at
  FROM raw_titles{sfx} WHERE id IS NOT NULL AND title IS NOT NULL),
credits{sfx} AS (
  SELECT DISTINCT id, upper(trim(name)) AS name, upper(trim(role)) AS role, character
  FROM raw_credits{sfx}
  WHERE role IN ('ACTOR', 'DIRECTOR') AND id IS NOT NULL AND name IS NOT NULL),
scores{sfx} AS (
  SELECT id, nullif(imdb_id, '') AS imdb_id, CAST(imdb_score AS DOUBLE) AS imdb_score,
         {to_long('imdb_votes')} AS imdb_votes,
         CAST(tmdb_popularity AS DOUBLE) AS tmdb_popularity, CAST(tmdb_score AS DOUBLE) AS tmdb_score
  FROM raw_titles{sfx} WHERE id IS NOT NULL),
genre_rows{sfx} AS (
  SELECT d.id, d.type, trim(u.piece) AS genre, CAST(u.pos AS INTEGER) AS position
  FROM (SELECT * FROM details{sfx} WHERE genres IS NOT NULL) d,
       unnest(string_split(d.genres, ',')) WITH ORDINALITY AS u(piece, pos)),
popularity{sfx} AS (
  SELECT d.id, d.title, d.type, d.description, d.release_year, d.genres, d.runtime_minutes,
         d.age_certification, s.imdb_id, s.imdb_score, s.imdb_votes, s.tmdb_popularity,
         s.tmdb_score, (SELECT t FROM t{sfx}) AS _updated_at
  FROM details{sfx} d LEFT JOIN scores{sfx} s ON d.id = s.id),
actors{sfx} AS (
  SELECT g.genre, c.name AS actor_name, CAST(count(*) AS BIGINT) AS total_performances,
         (SELECT t FROM t{sfx}) AS _updated_at
  FROM genre_rows{sfx} g JOIN credits{sfx} c ON g.id = c.id
  WHERE c.role = 'ACTOR' GROUP BY g.genre, c.name),
share_counts{sfx} AS (
  SELECT genre, CAST(count_if(type = 'MOVIE') AS BIGINT) AS total_movies,
         CAST(count_if(type = 'SHOW') AS BIGINT) AS total_shows,
         CAST(count(*) AS BIGINT) AS total_content
  FROM genre_rows{sfx} WHERE type IS NOT NULL GROUP BY genre),
shares{sfx} AS (
  SELECT genre, total_movies, total_shows, total_content,
         {pct('total_movies', 'total_content')} AS movie_pct,
         {pct('total_shows', 'total_content')} AS show_pct,
         (SELECT t FROM t{sfx}) AS _updated_at
  FROM share_counts{sfx})
"""


LATEST_TIME_SQL = "(SELECT max(_loaded_at) FROM title_loads)"
PREVIOUS_TIME_SQL = f"(SELECT max(_loaded_at) FROM title_loads WHERE _loaded_at < {LATEST_TIME_SQL})"

# The latest load and its models under unsuffixed names (t_latest is its run time).
LATEST_CTES = "t_latest AS (SELECT " + LATEST_TIME_SQL + " AS t)," + load_ctes("", LATEST_TIME_SQL)
PREVIOUS_CTES = load_ctes("_prev", PREVIOUS_TIME_SQL)


def with_latest(select: str) -> str:
    """A full statement: the latest-load CTEs followed by `select`."""
    return f"WITH {LATEST_CTES.strip()}\n{select.strip()}\n"


def with_latest_and_previous(select: str) -> str:
    """A full statement: CTEs of the latest load, then of the previous load (suffix _prev)."""
    return f"WITH {LATEST_CTES.strip()},\n{PREVIOUS_CTES.strip()}\n{select.strip()}\n"
