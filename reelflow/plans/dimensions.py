"""People, genres and countries as dimensions with lasting keys, linked to titles by bridges.

A member's key is a hash of its text, so it is the same in every run, needs no counter and no
sort, and new members get theirs wherever they lie. Two members of a dimension that hash alike
are told apart: one that is already registered keeps its key, of new ones the first in text order,
and the others are hashed again. Keys once given are read from the registry, never made anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelflow.functions.columns import split_pieces
from reelflow.plans.context import Catalog, LoadBuild
from reelflow.plans.models import credit_lines
from reelflow.session import fresh_run_folder, stored
from reelflow.sources import tables
from reelflow.sources.store import TableStore
from reelflow.sources.tables import ts_literal

DIMENSIONS = ("person", "genre", "country")


def title_members(build: LoadBuild) -> DataFrame:
    """(dimension, id, member) of one load: names in its credits, and genres and countries of its titles."""
    def pieces(dimension: str, column: str) -> DataFrame:
        exploded = build.details.where(F.col(column).isNotNull()).select("id", F.explode(split_pieces(column)).alias("piece"))
        return exploded.select(F.lit(dimension).alias("dimension"), "id", F.trim("piece").alias("member"))

    people = credit_lines(build.raw_credits).select(F.lit("person").alias("dimension"), "id", F.col("name").alias("member"))
    return people.unionByName(pieces("genre", "genres")).unionByName(pieces("country", "production_countries"))


def give_keys(new: DataFrame, taken: DataFrame | None, key_range: int | None = None) -> DataFrame:
    """`new` (dimension, member) with a `member_key` that no other member of the dimension has.

    `taken` has the keys (dimension, member_key) already given. `key_range` limits keys to
    0 up to it, for small catalogues or tests; it must leave room for all members.
    """
    given, waiting, attempt = [], new, 0
    while True:
        key = F.xxhash64("member", F.lit(attempt))
        tried = waiting.withColumn("member_key", F.pmod(key, F.lit(key_range)) if key_range else key)
        first = F.row_number().over(W.partitionBy("dimension", "member_key").orderBy("member")) == 1
        tried = tried.withColumn("free", first)
        if taken is not None:
            used = taken.select("dimension", "member_key").withColumn("used", F.lit(True))
            tried = tried.join(used, ["dimension", "member_key"], "left").withColumn("free", F.col("free") & F.col("used").isNull())
        tried = tried.select("dimension", "member", "member_key", "free")
        done = tried.where("free").drop("free")
        given.append(done)
        waiting = tried.where("NOT free").select("dimension", "member")
        if waiting.isEmpty():
            out = given[0]
            for more in given[1:]:
                out = out.unionByName(more)
            return out
        keys = done.select("dimension", "member_key")
        taken = keys if taken is None else taken.select("dimension", "member_key").unionByName(keys)
        attempt += 1


def register_load(store: TableStore, members: DataFrame, at: _dt.datetime, key_range: int | None = None) -> None:
    """Add one load's members (dimension, member) to the registry; known ones keep their keys."""
    stamp, known = ts_literal(at), store.read("members")
    found = stored(members.select("dimension", "member").distinct(), "load-members")
    dated = lambda df: df.withColumn("first_loaded_at", stamp).withColumn("last_loaded_at", stamp)
    if known is None:
        store.replace("members", dated(give_keys(found, None, key_range)), tag=at.isoformat())
        return
    names = ["dimension", "member"]
    seen = known.join(found.withColumn("again", F.lit(True)), names, "left").select(
        *names, "member_key",
        F.when(F.col("again"), F.least("first_loaded_at", stamp)).otherwise(F.col("first_loaded_at")).alias("first_loaded_at"),
        F.when(F.col("again"), F.greatest("last_loaded_at", stamp)).otherwise(F.col("last_loaded_at")).alias("last_loaded_at"),
    )
    new = dated(give_keys(found.join(known, names, "left_anti"), known, key_range))
    store.replace("members", seen.unionByName(new), tag=at.isoformat())


def publish_dimensions(store: TableStore, latest: DataFrame) -> None:
    """Write a table for each dimension, and a bridge from title id to member key for the load in `latest`."""
    members, txn = store.read("members"), store.transaction()
    linked = latest.join(members, ["dimension", "member"]).select("dimension", "id", "member_key").distinct()
    for dimension in DIMENSIONS:
        own = F.col("dimension") == dimension
        txn.replace(f"dim_{dimension}", members.where(own).drop("dimension"))
        txn.replace(f"title_{dimension}", linked.where(own).drop("dimension"))
    txn.commit()


def dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the members of every load in order, publish the dimensions, and return the registry."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "dimensions"), fresh=True)
    for at in sorted({*cat.load_times, *tables.load_times(cat.credit_loads)}):
        register_load(store, title_members(cat.build(at)), at)
    if not store.exists("members"):
        return spark.createDataFrame([], "dimension string, member string, member_key bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz")
    publish_dimensions(store, title_members(cat.latest))
    return store.read("members").select("dimension", "member", "member_key", "first_loaded_at", "last_loaded_at")
