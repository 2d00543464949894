"""The daily run, its quality gate, single layers, and replay resumption.

The catalogue folders written here hold made-up titles and credits.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelflow.operators import quality
from reelflow.plans import pipeline, quality_runs, refresh
from reelflow.plans.context import Catalog
from reelflow.sources.store import TableStore
from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS
from tests.conftest import data_dir
from tests.test_golden import CREDITS_DAY1, CREDITS_DAY2, DAY1, DAY2, TITLES_DAY1, _day2_titles

DIRTY_IDS = {"t4", "t5", ""}


def write_catalogue(spark, loads, folder):
    """Write title_loads and credit_loads (one load per (time, titles, credits)) plus the rules."""
    t_schema = "load_id string, _loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TITLE_COLUMNS)
    c_schema = "load_id string, _loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CREDIT_COLUMNS)
    titles, credits = [], []
    for at, t_rows, c_rows in loads:
        lid = at.strftime("%Y-%m-%d")
        titles += [(lid, at) + r for r in t_rows]
        credits += [(lid, at) + r for r in c_rows]
    spark.createDataFrame(titles, t_schema).write.parquet(f"{folder}/title_loads.parquet")
    spark.createDataFrame(credits, c_schema).write.parquet(f"{folder}/credit_loads.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/quality_rules.parquet").write.parquet(f"{folder}/quality_rules.parquet")
    return folder


def clean(titles, credits):
    t = [r for r in titles if r[0] not in DIRTY_IDS]
    c = [r for r in credits if r[0] and r[1].strip() != "" and r[3] in ("ACTOR", "DIRECTOR") and r[0] != "t9"]
    return t, c


@pytest.fixture(scope="module")
def clean_folder(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    return write_catalogue(spark, [(DAY1, *clean(TITLES_DAY1, CREDITS_DAY1))], folder)


@pytest.fixture(scope="module")
def dirty_two_days(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    return write_catalogue(spark, [(DAY1, TITLES_DAY1, CREDITS_DAY1), (DAY2, _day2_titles(), CREDITS_DAY2)], folder)


def test_gate_passes_clean_data(spark, clean_folder):
    result = {r[0]: (r[1], r[2]) for r in pipeline.gated_daily_run(spark, clean_folder).collect()}
    assert all(written for written, _ in result.values())
    assert result["show_details_stage"] == (True, 4)


def test_gate_withholds_facts_on_dirty_data(spark, dirty_two_days):
    result = {r[0]: r[1] for r in pipeline.gated_daily_run(spark, dirty_two_days).collect()}
    assert result["titles_raw"] and result["show_details_stage"]
    assert not any(result[f] for f in pipeline.FACT_TABLES)


def test_layers_run_alone(spark, clean_folder):
    cat = Catalog(spark, clean_folder)
    store = TableStore(spark, tempfile.mkdtemp(prefix="layers-"), fresh=True)
    pipeline.run_daily(spark, cat, store, layers=("raw",))
    assert store.exists("titles_raw") and not store.exists("show_details_stage")
    pipeline.run_daily(spark, cat, store, layers=("stage",))
    assert store.read("show_details_stage").count() == 4 and not store.exists("popularity_fact")
    result = pipeline.run_daily(spark, cat, store, layers=("fact", "test"))
    assert store.read("popularity_fact").count() == 4
    totals = {r["status"] for r in result["report"].collect()}
    assert totals == {"pass"}


def test_daily_run_stores_failures(spark, dirty_two_days):
    cat = Catalog(spark, dirty_two_days)
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"), fresh=True)
    result = pipeline.run_daily(spark, cat, store)
    failing = [r for r in result["report"].collect() if r["status"] != "pass"]
    rules = {r.rule_id: r for r in quality.read_rules(cat.quality_rules)}
    kept = {r["rule_id"]: quality_runs.audit_table(pipeline.audits_of(store), rules[r["rule_id"]]).count() for r in failing}
    assert failing and kept == {r["rule_id"]: r["failures"] for r in failing}


def test_replay_resumes_after_a_stop(spark, dirty_two_days):
    full = TableStore(spark, tempfile.mkdtemp(prefix="replay-"), fresh=True)
    refresh.replay_loads(spark, dirty_two_days, full)
    # A replay stopped after its first run, then started again on the same store.
    cat = Catalog(spark, dirty_two_days)
    partial = TableStore(spark, tempfile.mkdtemp(prefix="replay-"), fresh=True)
    refresh.run_facts(partial, cat.build(cat.load_times[0]))
    resumed = TableStore(spark, partial.root)
    ran = refresh.replay_loads(spark, dirty_two_days, resumed)
    assert ran == cat.load_times[1:]
    for name in refresh.FACT_KEYS:
        a = sorted(map(tuple, full.read(name).collect()), key=str)
        b = sorted(map(tuple, TableStore(spark, partial.root).read(name).collect()), key=str)
        assert a == b
    # Replaying again runs nothing and changes nothing.
    assert refresh.replay_loads(spark, dirty_two_days, TableStore(spark, partial.root)) == []


def test_replay_final_popularity(spark, dirty_two_days):
    pop = {r["id"]: r for r in refresh.daily_fact_replay(spark, dirty_two_days).collect()}
    assert sorted(pop) == ["t1", "t2", "t3", "t5", "t6", "t7"]
    assert pop["t6"]["_updated_at"] == DAY1 and pop["t1"]["_updated_at"] == DAY2
    assert pop["t1"]["imdb_score"] == 8.4


def test_snapshot_load_publishes_pairs(spark, dirty_two_days):
    rows = pipeline.snapshot_load(spark, dirty_two_days).orderBy("_loaded_at").collect()
    assert [(r["titles_rows"], r["credits_rows"]) for r in rows] == [(7, 11), (7, 13)]
    assert os.path.isdir(dirty_two_days)


def test_bulk_load_running_sizes(spark, dirty_two_days):
    rows = pipeline.bulk_load(spark, dirty_two_days).where(F.col("table_name") == "titles_raw").orderBy("_loaded_at")
    assert [(r["rows_appended"], r["rows_after"]) for r in rows.collect()] == [(7, 7), (7, 14)]
