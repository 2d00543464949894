"""The daily run from CSV files: own headers, merged facts, quarantine, reports and the gate.

The files are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from reelflow.operators import quality
from reelflow.plans import pipeline, quality_runs
from reelflow.sources.store import TableStore
from tests.conftest import data_dir

HEADER = "id,title,type,release_year,genres"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/quality_rules.parquet")


@pytest.fixture
def landing(tmp_path):
    def put(batch, **files):
        for name, body in files.items():
            folder = tmp_path / "landing" / f"kind={name.split('_')[0]}" / f"batch_id={batch}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"{name}.csv").write_text(body)
        return str(tmp_path / "landing")

    return put


def two_days(landing):
    landing(
        "2026-01-01",
        titles_a=f"{HEADER}\nt1,One,MOVIE,2001,['drama']\nt2,\"Two, too\",SHOW,2002,\"['drama', 'war']\"\n",
        titles_b="GENRES,SOURCE_TAG,Type,Title,ID\n['war'],feed-7,MOVIE,Three,t3\n",
        titles_empty="\n",
        credits_a="id,name,character,role\nt1,Ann,X,ACTOR\nt2,Ann,Y,ACTOR\nt3,Bo,Z,ACTOR\n",
        credits_bad="id,name\nt1,Cy,too many fields\n",
    )
    landing("2026-01-02", titles_a=f"{HEADER}\nt9,Alone,MOVIE,2003,['drama']\n", credits_a="\n")
    return landing(
        "2026-01-03",
        titles_a=f"{HEADER}\nt1,One,MOVIE,2001,['drama']\nt4,Four,MOVIE,2004,['drama']\n",
        credits_a="role,id,name\nACTOR,t1,ANN \nACTOR,t4,Ann\n",
    )


def test_files_to_merged_facts(spark, rules, landing, tmp_path):
    folder, store = two_days(landing), TableStore(spark, f"{tmp_path}/store")
    assert pipeline.run_csv_batches(spark, folder, rules, store) == ["2026-01-01", "2026-01-03"]
    counts = {(r["genre"], r["actor_name"]): (r["total_performances"], r["_updated_at"])
              for r in store.read("actors_dominating_fact").collect()}
    # Pairs of the first day that the last day lacks stay as they were.
    assert {k: n for k, (n, _) in counts.items()} == {("DRAMA", "ANN"): 2, ("WAR", "ANN"): 1, ("WAR", "BO"): 1}
    assert counts["DRAMA", "ANN"][1] > counts["WAR", "ANN"][1] == counts["WAR", "BO"][1]
    assert {r["id"] for r in store.read("popularity_fact").collect()} == {"t1", "t2", "t3", "t4"}
    lost = {(r["path"].split("/")[-1], r["reason"]) for r in store.read("quarantine").collect()}
    assert {name for name, _ in lost} == {"titles_empty.csv", "credits_bad.csv", "credits_a.csv"}
    assert ("titles_empty.csv", "the file is empty") in lost
    assert pipeline.reports_of(store).read().select("_loaded_at").distinct().count() == 2


def test_other_columns_reach_the_raw_table(spark, rules, landing, tmp_path):
    folder, store = two_days(landing), TableStore(spark, f"{tmp_path}/store")
    pipeline.run_csv_batches(spark, f"{folder}", rules, store)
    assert "SOURCE_TAG" not in store.read("titles_raw").columns  # the last batch has no such column
    first = [r for r in store._commit_rows("titles_raw") if r["tag"] == "2026-01-01"][0]["path"]
    tags = {(r["ID"], r["SOURCE_TAG"]) for r in spark.read.parquet(first).collect()}
    assert tags == {("t1", None), ("t2", None), ("t3", "feed-7")}


def load(store, spark, titles, at):
    rows = spark.createDataFrame([(at, *t) for t in titles], "_loaded_at timestamp_ntz, id string, title string, type string, release_year string, genres string")
    for c in pipeline.tables.TITLE_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    credits = spark.createDataFrame([(at, "t1", "Ann", None, "ACTOR")], "_loaded_at timestamp_ntz, id string, name string, character string, role string")
    pipeline.load_raw(store, rows, credits)


def test_gate_keeps_the_earlier_version_and_reports_are_replaced_by_run(spark, rules, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    day1, day2 = _dt.datetime(2026, 1, 1), _dt.datetime(2026, 1, 2)
    load(store, spark, [("t1", "One", "MOVIE", "2001", "['drama']")], day1)
    result = pipeline.build_and_test(store, rules, day1, gate=True)
    assert all(r["written"] for r in result["decisions"].collect())
    before = sorted(store.read("popularity_fact").collect())
    load(store, spark, [("t1", "New name", "film", "2001", "['drama']"), ("t2", "Two", "MOVIE", "2002", "['war']")], day2)
    result = pipeline.build_and_test(store, rules, day2, gate=True)
    assert not any(r["written"] for r in result["decisions"].collect())
    assert sorted(store.read("popularity_fact").collect()) == before
    wrong_type = [r for r in quality.read_rules(rules) if (r.model, r.column_name, r.test) == ("titles_raw", "type", "accepted_values")][0]
    assert [tuple(r) for r in quality_runs.audit_table(pipeline.audits_of(store), wrong_type).collect()] == [("film", 1)]

    def changes(at):
        return {r["rule_id"]: (r["failures"], r["change"]) for r in pipeline.reports_of(store).changes().collect() if r["_loaded_at"] == at}

    assert changes(day1)[wrong_type.rule_id] == (0, None) and changes(day2)[wrong_type.rule_id] == (1, 1)
    load(store, spark, [("t1", "New name", "SHOW", "2001", "['drama']")], day2)
    pipeline.build_and_test(store, rules, day2)  # the second day again, mended: its report alone is replaced
    assert changes(day1)[wrong_type.rule_id] == (0, None) and changes(day2)[wrong_type.rule_id] == (0, 0)
    assert quality_runs.audit_table(pipeline.audits_of(store), wrong_type).count() == 0
    load(store, spark, [("t1", "New name", "film", "2001", "['drama']")], day2)
    with pytest.raises(quality_runs.QualityFailure):
        pipeline.build_and_test(store, rules, day2, strict=True)
    assert changes(day2)[wrong_type.rule_id] == (1, 1)
