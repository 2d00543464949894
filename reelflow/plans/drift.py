"""What changed when it shouldn't have: facts that drifted from a rebuild, casts that won't settle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import missing_to_null, upper_trim
from reelflow.plans import models, refresh
from reelflow.plans.context import Catalog, LoadBuild
from reelflow.plans.sql_parts import RAW_CREDIT_COLUMNS_SQL
from reelflow.session import fresh_run_folder
from reelflow.sources import tables
from reelflow.sources.store import TableStore


def differing_keys(refreshed: DataFrame, rebuilt: DataFrame, keys: tuple[str, ...], ignore: tuple[str, ...] = ("_updated_at",)) -> DataFrame:
    """The keys whose rows differ between two tables, and how: stale, missing or different.

    Tables are compared as bags of rows: order doesn't matter, repeated rows count and NULL
    equals NULL. Equal rows cancel out before anything is grouped by key, so a key with many
    rows costs no more than others.
    """
    columns = [c for c in refreshed.columns if c not in ignore]
    signed = refreshed.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = signed.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    status = F.when(F.col("new") == 0, "stale").when(F.col("old") == 0, "missing").otherwise("different")
    return (
        rows.groupBy(*keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differ"))
        .where("differ").select(*keys, status.alias("status"))
    )


def fact_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys on which facts refreshed after every load, by their literal rules, disagree with full builds."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "fact_drift"), fresh=True)
    steps = {
        "popularity_fact": refresh.refresh_popularity,
        "content_type_share_fact": refresh.refresh_content_share,
        "actors_dominating_fact": refresh.refresh_actors_lookback,
    }
    build: LoadBuild | None = None
    for at in cat.load_times:
        build = cat.build(at)
        txn = store.transaction()
        for fact, step in steps.items():
            txn.replace(fact, step(store.read(fact), build))
        txn.commit()
    columns = ("id", "genre", "actor_name")
    empty = spark.createDataFrame([], "model string, id string, genre string, actor_name string, status string")
    if build is None:
        return empty
    found = []
    for fact in steps:
        keys = models.FACT_KEYS[fact]
        found.append(differing_keys(store.read(fact), build.model(fact), keys).select(
            F.lit(fact).alias("model"), *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in columns], "status"
        ))
    return reduce(DataFrame.unionByName, found, empty)


def cast_churn(credits: DataFrame) -> DataFrame:
    """(id, people_added, people_dropped, changed_loads) from (id, name, load), loads numbered in order.

    One pass over all loads: a person's loads on a title fall into unbroken stretches. Each
    stretch that begins after the title's own has someone added, each that ends before it
    someone dropped; nothing is compared load by load.
    """
    listed = credits.groupBy("id", "name").agg(F.collect_set("load").alias("loads"))
    has = lambda load: F.array_contains("loads", load)
    edges = F.concat(
        F.transform(F.filter("loads", lambda x: ~has(x - 1)), lambda x: F.struct(x.alias("load"), F.lit(1).alias("added"), F.lit(0).alias("dropped"))),
        F.transform(F.filter("loads", lambda x: ~has(x + 1)), lambda x: F.struct((x + 1).alias("load"), F.lit(0).alias("added"), F.lit(1).alias("dropped"))),
    )
    changes = listed.select("id", F.inline(edges)).groupBy("id", "load").agg(F.sum("added").alias("added"), F.sum("dropped").alias("dropped"))
    # A change counts in loads where the title has people both then and in the load before.
    present = credits.select("id", "load").distinct()
    compared = present.join(present.select("id", (F.col("load") + 1).alias("load")), ["id", "load"], "left_semi")
    counted = changes.join(compared, ["id", "load"], "left_semi").groupBy("id").agg(
        F.sum("added").alias("people_added"), F.sum("dropped").alias("people_dropped"), F.count(F.lit(1)).alias("changed_loads")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return credits.select("id").distinct().join(counted, "id", "left").select("id", *map(zero, ("people_added", "people_dropped", "changed_loads")))


def credit_churn_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Per title, people who joined or left its credits from one load to the next."""
    loads = Catalog(spark, root).credit_loads
    times = tables.load_times(loads)
    number = F.array_position(F.array(*map(tables.ts_literal, times)), F.col("_loaded_at")) if times else F.lit(0)
    raw = loads.select(number.cast("int").alias("load"), *[missing_to_null(c).alias(c) for c in tables.CREDIT_COLUMNS])
    people = raw.where(F.col("role").isin(*models.CREDIT_ROLES) & F.col("id").isNotNull() & F.col("name").isNotNull())
    return cast_churn(people.select("id", upper_trim("name").alias("name"), "load").distinct())


CREDIT_CHURN_BY_TITLE_SQL = f"""
WITH loads AS (SELECT _loaded_at, row_number() OVER (ORDER BY _loaded_at) AS load FROM (SELECT DISTINCT _loaded_at FROM credit_loads)),
people AS (SELECT DISTINCT id, upper(trim(name, ' ')) AS name, load FROM (SELECT _loaded_at, {RAW_CREDIT_COLUMNS_SQL} FROM credit_loads) JOIN loads USING (_loaded_at)
           WHERE role IN ('ACTOR', 'DIRECTOR') AND id IS NOT NULL AND name IS NOT NULL),
titles AS (SELECT DISTINCT id, load FROM people),
steps AS (SELECT a.id, a.load FROM titles a JOIN titles b ON a.id = b.id AND a.load = b.load + 1),
changes AS (
  SELECT s.id, s.load,
    (SELECT count(*) FROM people p WHERE p.id = s.id AND p.load = s.load
       AND NOT EXISTS (SELECT 1 FROM people q WHERE q.id = p.id AND q.name = p.name AND q.load = s.load - 1)) AS added,
    (SELECT count(*) FROM people p WHERE p.id = s.id AND p.load = s.load - 1
       AND NOT EXISTS (SELECT 1 FROM people q WHERE q.id = p.id AND q.name = p.name AND q.load = s.load)) AS dropped
  FROM steps s)
SELECT t.id, CAST(coalesce(sum(added), 0) AS BIGINT) AS people_added, CAST(coalesce(sum(dropped), 0) AS BIGINT) AS people_dropped,
       CAST(count(*) FILTER (WHERE added + dropped > 0) AS BIGINT) AS changed_loads
FROM (SELECT DISTINCT id FROM people) t LEFT JOIN changes USING (id) GROUP BY t.id"""
