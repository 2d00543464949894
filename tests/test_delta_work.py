"""Costly inputs of merges are computed once, and merged rows are right all the same."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelflow.operators.incremental import merge_upsert
from reelflow.plans import dimensions, refresh
from reelflow.session import fresh_run_folder
from reelflow.sources.store import TableStore

RUN = dt.datetime(2026, 3, 2, 3)
FACT = "genre string, actor_name string, total_performances long, _updated_at timestamp_ntz"


@pytest.fixture
def counted(spark):
    """A function that passes a column on and counts its rows, and the count."""
    calls = spark.sparkContext.accumulator(0)

    def passed_on(value):
        calls.add(1)
        return value

    return F.udf(passed_on, "string").asNondeterministic(), calls


def test_actor_aggregate_is_computed_once_for_a_merge(spark, counted):
    count, calls = counted
    old = [("drama", "ANN", 3, RUN - dt.timedelta(hours=9)), ("", "BO", 1, RUN - dt.timedelta(days=3))]
    new = [("drama", "ANN", 4, RUN), ("crime", "CY", None, RUN)]
    target = spark.createDataFrame(old, FACT)
    build = SimpleNamespace(actors=spark.createDataFrame(new, FACT).withColumn("actor_name", count("actor_name")), run_ts=RUN)
    assert {tuple(r) for r in refresh.refresh_actors(target, build).collect()} == {*new, old[1]}
    assert calls.value == len(new)
    assert {tuple(r) for r in refresh.refresh_actors_lookback(target, build).collect()} == {new[0], old[1]}
    assert calls.value == 2 * len(new)


def test_unique_merge_equals_the_general_one(spark):
    rows = lambda *values: spark.createDataFrame(values, "a string, b string, n long")
    target = rows(("x", "y", 1), ("x", None, 2), (None, None, 3), ("z", "y", 4))
    delta = rows(("x", "y", None), ("x", None, 5), (None, None, 6), ("w", "y", 7))
    merged = [sorted(map(repr, merge_upsert(target, delta, ["a", "b"], unique=u).collect())) for u in (False, True)]
    assert merged[0] == merged[1]


def test_members_of_a_load_are_found_once(spark, counted):
    count, calls = counted
    store = TableStore(spark, fresh_run_folder(spark, "members-test"), fresh=True)
    for day in (1, 2):
        members = spark.createDataFrame([("genre", f"g{n}") for n in range(day, day + 3)], "dimension string, member string")
        dimensions.register_load(store, members.withColumn("member", count("member")), dt.datetime(2026, 3, day))
        assert calls.value == 3 * day
    assert store.row_count("members") == 4
