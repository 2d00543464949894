"""Incremental fact refreshes, title history and the daily replay.

A refresh reads the previous version of a fact from the table store, selects a
delta, merges it by key and writes the result as the next version. Facts keep their
own `_updated_at`, which is the only incremental state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import missing_to_null
from reelflow.operators import history, incremental
from reelflow.plans.context import Catalog, LoadBuild
from reelflow.plans.models import FACT_KEYS
from reelflow.plans.sql_parts import RAW_CREDIT_COLUMNS_SQL, RAW_TITLE_COLUMNS_SQL, clean_list, to_long, with_latest, with_latest_and_previous
from reelflow.session import fresh_run_folder
from reelflow.sources import tables
from reelflow.sources.store import TableStore

# The high-water mark of the example refresh: the latest stamp of a target built
# from the retried load of 2026-03-02.
EXAMPLE_HIGH_WATER = _dt.datetime(2026, 3, 2, 2, 47, 30)


# ---------------------------------------------------------------------------- refresh steps

def refresh_popularity(target: DataFrame | None, build: LoadBuild, as_written: bool = False) -> DataFrame:
    """Merge the popularity rows of titles loaded after the target's high-water mark.

    An existing but empty target has no mark; by default that means a full build, while
    `as_written=True` keeps the literal behaviour of comparing with a NULL mark, which
    selects nothing.
    """
    mark = incremental.high_water_mark(target)
    if mark is None and target is not None and as_written:
        return target
    delta_ids = incremental.keys_after_high_water(build.details, mark)
    delta = build.popularity.join(delta_ids, "id", "left_semi")
    return incremental.merge_upsert(target, delta, FACT_KEYS["popularity_fact"])


def refresh_content_share(target: DataFrame | None, build: LoadBuild) -> DataFrame:
    """Recompute, from all current titles, every genre listed by a title loaded after the mark."""
    mark = incremental.high_water_mark(target)
    changed = incremental.list_pieces(
        incremental.after_high_water(build.details, mark), "genres", "genre"
    )
    delta = build.shares.join(changed, "genre", "left_semi")
    return incremental.merge_upsert(target, delta, FACT_KEYS["content_type_share_fact"], unique=True)


def refresh_actors(target: DataFrame | None, build: LoadBuild) -> DataFrame:
    """Merge the whole recomputed actor aggregate on (genre, actor_name)."""
    return incremental.merge_upsert(target, build.actors, FACT_KEYS["actors_dominating_fact"], unique=True)


def refresh_actors_lookback(target: DataFrame | None, build: LoadBuild) -> DataFrame:
    """Recompute only pairs already in the target and updated within a day of the run.

    New pairs are never inserted, and a pair that misses the window keeps its old count.
    """
    if target is None:
        return build.actors
    keys = FACT_KEYS["actors_dominating_fact"]
    recent = incremental.recent_keys(target, keys, build.run_ts)
    delta = build.actors.join(recent, list(keys), "left_semi")
    return incremental.merge_upsert(target, delta, keys, unique=True)


def _two_step(spark: SparkSession, root: str, fact: str, build_target, refresh) -> DataFrame:
    """Write the fact built from the previous load, refresh it from the latest, return it."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, fact), fresh=True)
    store.replace(fact, build_target(cat.previous))
    merged = refresh(store.read(fact), cat.build(cat.latest_time))
    store.replace(fact, merged)
    return store.read(fact)


def popularity_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the popularity fact of the previous load with the latest load."""
    return _two_step(spark, root, "popularity_fact", lambda b: b.popularity, refresh_popularity)


def content_type_share_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the genre share fact of the previous load with the latest load."""
    return _two_step(spark, root, "content_type_share_fact", lambda b: b.shares, refresh_content_share)


def actors_dominating_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the actor fact of the previous loads by merging the latest full aggregate."""
    return _two_step(spark, root, "actors_dominating_fact", lambda b: b.actors, refresh_actors)


def actors_dominating_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the actor fact with the one-day lookback: only recent existing pairs change."""
    return _two_step(spark, root, "actors_dominating_fact", lambda b: b.actors, refresh_actors_lookback)


# ---------------------------------------------------------------------------- delta queries

def _clean_title_rows(title_loads: DataFrame) -> DataFrame:
    """All loads with tokens read as NULL and rows without an id dropped."""
    return title_loads.select(
        "load_id", "_loaded_at", *[missing_to_null(c).alias(c) for c in tables.TITLE_COLUMNS]
    ).where(F.col("id").isNotNull())


def incremental_high_water(spark: SparkSession, root: str,
                           mark: _dt.datetime = EXAMPLE_HIGH_WATER) -> DataFrame:
    """Ids of titles (with an id and a title) loaded strictly after the high-water mark."""
    rows = _clean_title_rows(Catalog(spark, root).title_loads).where(F.col("title").isNotNull())
    return incremental.keys_after_high_water(rows, mark)


def title_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Titles inserted, deleted or changed between the two most recent loads."""
    cat = Catalog(spark, root)
    rows = _clean_title_rows(cat.title_loads)
    prev = tables.rows_of_load(rows, cat.previous_time)
    last = tables.rows_of_load(rows, cat.latest_time)
    return history.snapshot_changes(prev, last, "id", tables.TITLE_COLUMNS)


def incremental_changed_groups(spark: SparkSession, root: str) -> DataFrame:
    """Genre shares recomputed for the genres of titles inserted or updated in the latest load."""
    cat = Catalog(spark, root)
    changed_ids = title_change_detection(spark, root).where(F.col("status").isin("inserted", "updated")).select("id")
    touched = cat.latest.details.join(changed_ids, "id", "left_semi")
    genres = incremental.list_pieces(touched, "genres", "genre")
    return cat.latest.shares.join(genres, "genre", "left_semi")


def title_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every title across loads with its validity interval, stored."""
    cat = Catalog(spark, root)
    rows = _clean_title_rows(cat.title_loads).drop("load_id")
    versions = history.version_history(rows, cat.load_times, "id", tables.TITLE_COLUMNS)
    store = TableStore(spark, fresh_run_folder(spark, "title_history"), fresh=True)
    store.replace("title_history", versions)
    return store.read("title_history")


def title_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each title load in order into a table keyed by id, written after every load."""
    cat = Catalog(spark, root)
    rows = _clean_title_rows(cat.title_loads)
    store = TableStore(spark, fresh_run_folder(spark, "title_latest_state"), fresh=True)
    for at in cat.load_times:
        merged = incremental.merge_upsert(store.read("title_latest_state"), tables.rows_of_load(rows, at), ["id"])
        store.replace("title_latest_state", merged, tag=at.isoformat())
    return store.read("title_latest_state")


# ---------------------------------------------------------------------------- replay

def run_facts(store: TableStore, build: LoadBuild) -> None:
    """One daily fact run: refresh all three facts and publish them in one commit.

    A failure before the commit leaves every fact at its previous version.
    """
    targets = {name: store.read(name) for name in FACT_KEYS}
    merged = {
        "popularity_fact": refresh_popularity(targets["popularity_fact"], build),
        "content_type_share_fact": refresh_content_share(targets["content_type_share_fact"], build),
        "actors_dominating_fact": refresh_actors(targets["actors_dominating_fact"], build),
    }
    txn = store.transaction()
    for name, df in merged.items():
        txn.replace(name, df, tag=build.run_ts.isoformat())
    txn.commit()


def replay_loads(spark: SparkSession, root: str, store: TableStore) -> list[_dt.datetime]:
    """Run the facts once per load in load order, skipping runs already committed.

    The runs committed so far are read from the store, so a replay that stopped part
    way resumes at the first run not completed. Returns the load times run now.
    """
    cat = Catalog(spark, root)
    done = set(store.tags("popularity_fact"))
    ran = []
    for at in cat.load_times:
        if at.isoformat() in done:
            continue
        run_facts(store, cat.build(at))
        ran.append(at)
    return ran


def daily_fact_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay every load through stages and incremental facts; the final popularity fact."""
    store = TableStore(spark, fresh_run_folder(spark, "replay"), fresh=True)
    replay_loads(spark, root, store)
    return store.read("popularity_fact")


_ALL_LOADS_CTES = f"""
raw AS (SELECT load_id, _loaded_at, {RAW_TITLE_COLUMNS_SQL} FROM title_loads),
d AS (SELECT id, title, type, description, {to_long('release_year')} AS release_year,
             {clean_list('genres')} AS genres, {to_long('runtime')} AS runtime_minutes,
             nullif(trim(age_certification), '') AS age_certification, _loaded_at
      FROM raw WHERE id IS NOT NULL AND title IS NOT NULL),
s AS (SELECT id, _loaded_at, nullif(imdb_id, '') AS imdb_id, CAST(imdb_score AS DOUBLE) AS imdb_score,
             {to_long('imdb_votes')} AS imdb_votes, CAST(tmdb_popularity AS DOUBLE) AS tmdb_popularity,
             CAST(tmdb_score AS DOUBLE) AS tmdb_score
      FROM raw WHERE id IS NOT NULL)
"""

POPULARITY_FACT_INCREMENTAL_SQL = with_latest_and_previous("""
SELECT * FROM popularity_prev p WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.id = p.id)
UNION ALL SELECT * FROM popularity""")

CONTENT_TYPE_SHARE_INCREMENTAL_SQL = with_latest_and_previous("""
, changed AS (SELECT DISTINCT trim(u.piece) AS genre
             FROM (SELECT * FROM details WHERE genres IS NOT NULL) d, unnest(string_split(d.genres, ',')) AS u(piece)),
delta AS (SELECT * FROM shares WHERE genre IN (SELECT genre FROM changed))
SELECT * FROM shares_prev p WHERE NOT EXISTS (SELECT 1 FROM delta x WHERE x.genre = p.genre)
UNION ALL SELECT * FROM delta""").replace("\n, changed AS", ",\nchanged AS")

ACTORS_DOMINATING_INCREMENTAL_SQL = with_latest_and_previous("""
SELECT * FROM actors_prev p
WHERE NOT EXISTS (SELECT 1 FROM actors x WHERE x.genre = p.genre AND x.actor_name = p.actor_name)
UNION ALL SELECT * FROM actors""")

ACTORS_DOMINATING_LOOKBACK_SQL = with_latest_and_previous("""
, delta AS (
  SELECT x.* FROM actors x WHERE EXISTS (
    SELECT 1 FROM actors_prev p WHERE p.genre = x.genre AND p.actor_name = x.actor_name
      AND p._updated_at > (SELECT t FROM t) - INTERVAL 1 DAY))
SELECT * FROM actors_prev p
WHERE NOT EXISTS (SELECT 1 FROM delta x WHERE x.genre = p.genre AND x.actor_name = p.actor_name)
UNION ALL SELECT * FROM delta""").replace("\n, delta AS", ",\ndelta AS")

INCREMENTAL_HIGH_WATER_SQL = f"""
SELECT DISTINCT id FROM (SELECT _loaded_at, {RAW_TITLE_COLUMNS_SQL} FROM title_loads)
WHERE id IS NOT NULL AND title IS NOT NULL AND _loaded_at > TIMESTAMP '2026-03-02 02:47:30'"""

TITLE_LATEST_STATE_SQL = f"""
WITH {_ALL_LOADS_CTES.strip()}
SELECT load_id, _loaded_at, {', '.join(tables.TITLE_COLUMNS)} FROM (
  SELECT *, max(_loaded_at) OVER (PARTITION BY id) AS m FROM raw WHERE id IS NOT NULL)
WHERE _loaded_at = m"""

DAILY_FACT_REPLAY_SQL = f"""
WITH {_ALL_LOADS_CTES.strip()},
last AS (SELECT id, max(_loaded_at) AS m FROM d GROUP BY id)
SELECT d.id, d.title, d.type, d.description, d.release_year, d.genres, d.runtime_minutes, d.age_certification,
       s.imdb_id, s.imdb_score, s.imdb_votes, s.tmdb_popularity, s.tmdb_score, d._loaded_at AS _updated_at
FROM d JOIN last ON d.id = last.id AND d._loaded_at = last.m
LEFT JOIN s ON s.id = d.id AND s._loaded_at = d._loaded_at"""


def fact_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every committed version of each fact during a replay of all loads, from the commit log.

    One row per fact and run: the version number, the run time it was stamped with and
    its row count, read from commit records without scanning the tables.
    """
    store = TableStore(spark, fresh_run_folder(spark, "replay_versions"), fresh=True)
    replay_loads(spark, root, store)
    rows = [
        (name, int(r["version"]), _dt.datetime.fromisoformat(r["tag"]), int(r["rows"]))
        for name in FACT_KEYS
        for r in store._commit_rows(name)
    ]
    return spark.createDataFrame(rows, "fact string, version bigint, run_ts timestamp_ntz, rows bigint")


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in tables.TITLE_COLUMNS)


_OTHER_COLUMNS = [c for c in tables.TITLE_COLUMNS if c != "id"]

TITLE_CHANGE_DETECTION_SQL = f"""
WITH raw AS (SELECT _loaded_at, {RAW_TITLE_COLUMNS_SQL} FROM title_loads),
times AS (SELECT max(_loaded_at) AS t,
                 (SELECT max(_loaded_at) FROM title_loads
                  WHERE _loaded_at < (SELECT max(_loaded_at) FROM title_loads)) AS tp FROM title_loads),
p AS (SELECT {', '.join(tables.TITLE_COLUMNS)} FROM raw WHERE id IS NOT NULL AND _loaded_at = (SELECT tp FROM times)),
l AS (SELECT {', '.join(tables.TITLE_COLUMNS)} FROM raw WHERE id IS NOT NULL AND _loaded_at = (SELECT t FROM times)),
pc AS (SELECT *, count(*) AS n FROM p GROUP BY ALL),
lc AS (SELECT *, count(*) AS n FROM l GROUP BY ALL),
lines AS (SELECT coalesce(pc.id, lc.id) AS id, coalesce(pc.n, 0) AS pn, coalesce(lc.n, 0) AS ln
          FROM pc FULL OUTER JOIN lc ON {_same('pc', 'lc')}),
per AS (SELECT id, sum(pn) AS pl, sum(ln) AS ll, max(CASE WHEN pn <> ln THEN 1 ELSE 0 END) AS d
        FROM lines GROUP BY id),
status AS (SELECT id, CASE WHEN pl = 0 THEN 'inserted' WHEN ll = 0 THEN 'deleted'
                           WHEN d = 1 THEN 'updated' END AS status, pl, ll FROM per),
cols AS (SELECT p.id, CAST({' + '.join(f'CAST(p.{c} IS DISTINCT FROM l.{c} AS INTEGER)' for c in _OTHER_COLUMNS)} AS INTEGER) AS n
         FROM p JOIN l ON p.id = l.id)
SELECT s.id, s.status, CASE WHEN s.status = 'updated' AND s.pl = 1 AND s.ll = 1 THEN c.n END AS changed_columns
FROM status s LEFT JOIN cols c ON s.id = c.id AND s.pl = 1 AND s.ll = 1
WHERE s.status IS NOT NULL"""

INCREMENTAL_CHANGED_GROUPS_SQL = with_latest(f"""
, changed AS (SELECT id FROM {"(" + TITLE_CHANGE_DETECTION_SQL.strip() + ")"} WHERE status IN ('inserted', 'updated')),
touched AS (SELECT DISTINCT trim(u.piece) AS genre
            FROM (SELECT * FROM details WHERE genres IS NOT NULL AND id IN (SELECT id FROM changed)) d,
                 unnest(string_split(d.genres, ',')) AS u(piece))
SELECT * FROM shares WHERE genre IN (SELECT genre FROM touched)""").replace("\n, changed AS", ",\nchanged AS")

TITLE_HISTORY_SCD2_SQL = f"""
WITH raw AS (SELECT _loaded_at, {RAW_TITLE_COLUMNS_SQL} FROM title_loads),
loads AS (SELECT _loaded_at, CAST(row_number() OVER (ORDER BY _loaded_at) - 1 AS INTEGER) AS idx,
                 lead(_loaded_at) OVER (ORDER BY _loaded_at) AS next_at
          FROM (SELECT DISTINCT _loaded_at FROM title_loads)),
dl AS (SELECT DISTINCT l.idx, {', '.join('r.' + c for c in tables.TITLE_COLUMNS)}
       FROM raw r JOIN loads l ON r._loaded_at = l._loaded_at WHERE r.id IS NOT NULL),
n AS (SELECT id, idx, count(*) AS lines FROM dl GROUP BY id, idx),
matched AS (SELECT a.id, a.idx, count(*) AS both_lines FROM dl a JOIN dl b
            ON b.idx = a.idx - 1 AND {_same('a', 'b')} GROUP BY a.id, a.idx),
flags AS (
  SELECT n.id, n.idx,
         CASE WHEN p.id IS NULL THEN 1
              WHEN n.lines = p.lines AND coalesce(m.both_lines, 0) = n.lines THEN 0 ELSE 1 END AS starts
  FROM n LEFT JOIN n p ON p.id = n.id AND p.idx = n.idx - 1
  LEFT JOIN matched m ON m.id = n.id AND m.idx = n.idx),
versions AS (SELECT id, idx, sum(starts) OVER (PARTITION BY id ORDER BY idx) AS v FROM flags),
spans AS (SELECT id, v, min(idx) AS first_idx, max(idx) AS last_idx FROM versions GROUP BY id, v)
SELECT f._loaded_at AS valid_from, t.next_at AS valid_to, {', '.join('d.' + c for c in tables.TITLE_COLUMNS)}
FROM spans s JOIN loads f ON f.idx = s.first_idx JOIN loads t ON t.idx = s.last_idx
JOIN dl d ON d.id = s.id AND d.idx = s.first_idx"""


def credit_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Credit lines whose count changed between the two latest credit loads.

    Credits have no key of their own, so lines are compared whole (id, name, character,
    role; tokens as NULL, NULL equal to NULL): 'inserted' lines are new, 'deleted' lines
    are gone, 'recounted' lines appear a different number of times.
    """
    cat = Catalog(spark, root)
    times = tables.load_times(cat.credit_loads)
    prev_t, last_t = (times[-2], times[-1]) if len(times) >= 2 else (None, times[-1] if times else None)
    cols = list(tables.CREDIT_COLUMNS)
    prev = tables.raw_credits(tables.rows_of_load(cat.credit_loads, prev_t)).select(*cols, F.lit(0).alias("side"))
    last = tables.raw_credits(tables.rows_of_load(cat.credit_loads, last_t)).select(*cols, F.lit(1).alias("side"))
    counts = prev.unionByName(last).groupBy(*cols).agg(
        F.count_if(F.col("side") == 0).alias("previous_lines"), F.count_if(F.col("side") == 1).alias("latest_lines")
    )
    status = (
        F.when(F.col("previous_lines") == 0, "inserted")
        .when(F.col("latest_lines") == 0, "deleted")
        .otherwise("recounted")
    )
    return counts.where(F.col("previous_lines") != F.col("latest_lines")).select(
        *cols, status.alias("status"), "previous_lines", "latest_lines"
    )


CREDIT_LINE_CHANGES_SQL = f"""
WITH raw AS (SELECT _loaded_at, {RAW_CREDIT_COLUMNS_SQL} FROM credit_loads),
times AS (SELECT max(_loaded_at) AS t,
                 (SELECT max(_loaded_at) FROM credit_loads
                  WHERE _loaded_at < (SELECT max(_loaded_at) FROM credit_loads)) AS tp FROM credit_loads),
c AS (SELECT id, name, character, role,
             CAST(count_if(_loaded_at = (SELECT tp FROM times)) AS BIGINT) AS previous_lines,
             CAST(count_if(_loaded_at = (SELECT t FROM times)) AS BIGINT) AS latest_lines
      FROM raw WHERE _loaded_at IN ((SELECT t FROM times), (SELECT tp FROM times))
      GROUP BY id, name, character, role)
SELECT id, name, character, role,
       CASE WHEN previous_lines = 0 THEN 'inserted' WHEN latest_lines = 0 THEN 'deleted' ELSE 'recounted' END AS status,
       previous_lines, latest_lines
FROM c WHERE previous_lines <> latest_lines"""
