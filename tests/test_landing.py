"""Batch jobs over landed CSV files against Python's csv module, and plan checks."""

from __future__ import annotations

import contextlib
import csv
import io
import re
from collections import defaultdict

import pytest

from reelflow.plans import reports
from reelflow.plans.context import Catalog
from reelflow.sources.tables import TITLE_COLUMNS
from tests.conftest import data_dir

MISSING = {"", "NaN", "nan", "-NaN", "-nan", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "None", "#N/A",
           "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"}


def arrivals(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/landed_files.parquet").collect()]


def records(body):
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_latest_load_filter_reaches_the_scan(spark):
    plan = _plan(Catalog(spark, data_dir("sf0.01")).latest.details)
    assert "PushedFilters: [IsNotNull(_loaded_at), EqualTo(_loaded_at," in plan


def test_column_pruning_of_raw_scan(spark):
    df = Catalog(spark, data_dir("sf0.01")).latest.shares
    plan = _plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "imdb_score" not in s for s in schemas)


@pytest.mark.parametrize("job", [
    lambda spark, root: Catalog(spark, root).latest.popularity,
    lambda spark, root: Catalog(spark, root).latest.actors,
    lambda spark, root: Catalog(spark, root).latest.shares,
    reports.person_credit_summary, reports.genre_cooccurrence, reports.genre_actor_ranking,
    reports.country_genre_matrix, reports.actor_director_pairs,
], ids=["popularity", "actors", "shares", "people", "cooccurrence", "ranking", "matrix", "directors"])
def test_core_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan
