"""Nested title records, and facts after a batch was taken back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.plans import documents, withdrawal
from reelflow.plans.context import Catalog
from reelflow.plans.models import FACT_KEYS
from reelflow.plans.refresh import replay_loads
from reelflow.sources.store import TableStore
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_documents_match_sql(spark, size):
    path = data_dir(size)
    result = duck_for(path).execute(documents.TITLE_DOCUMENTS_SQL)
    names = [d[0] for d in result.description]
    want = {r[0]: dict(zip(names, r, strict=True)) for r in result.fetchall()}
    rows = documents.title_documents(spark, path).collect()
    assert len(rows) == len(want) > 0
    assert {r["id"]: r.asDict(recursive=True) for r in rows} == want


def test_ids_with_different_rows_are_quarantined(spark, tmp_path):
    # Made-up titles: `a` is repeated, `b` has two titles, `c` has two scores.
    details = spark.createDataFrame(
        [("a", "A", " X,Y, X,,"), ("a", "A", " X,Y, X,,"), ("b", "B", None), ("b", "b", None), ("c", "C", None), ("d", "D", None)],
        "id string, title string, genres string",
    )
    for name in ("type", "description", "age_certification", "production_countries"):
        details = details.withColumn(name, F.lit(None).cast("string"))
    for name in ("release_year", "runtime_minutes", "seasons"):
        details = details.withColumn(name, F.lit(None).cast("long"))
    scores = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("c", None), ("d", None)], "id string, imdb_score double")
    for name in documents.SCORES[1:]:
        scores = scores.withColumn(name, F.lit(None).cast("double"))
    credits = spark.createDataFrame(
        [("a", "P", "ACTOR", "z"), ("a", "P", "ACTOR", "k"), ("a", "P", "ACTOR", None), ("a", "", "ACTOR", "x"), ("a", "P", "DIRECTOR", None)],
        "id string, name string, role string, character string",
    )
    folder = str(tmp_path / "out")
    got = {r["id"]: r for r in documents.publish_documents(details, scores, credits, folder).collect()}
    assert set(got) == {"a", "d"}
    assert got["a"]["genres"] == ["X", "Y"] and got["a"]["directors"] == ["P"]
    assert [tuple(p) for p in got["a"]["actors"]] == [("P", ["k", "z"])]
    assert got["d"]["genres"] == got["d"]["actors"] == got["d"]["directors"] == []
    held = {k: sorted(r["id"] for r in spark.read.parquet(f"{folder}/quarantine/{k}").collect()) for k in ("details", "scores")}
    assert held == {"details": ["b", "b", "c"], "scores": ["b", "c", "c"]}


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_withdrawn_facts_equal_a_replay_without_the_batch(spark, tmp_path, size):
    path, rest = data_dir(size), str(tmp_path / "rest")
    cat = Catalog(spark, path)
    bad = withdrawal.EXAMPLE_BATCH
    for name, loads in (("title_loads", cat.title_loads), ("credit_loads", cat.credit_loads)):
        loads.where(~F.col("load_id").eqNullSafe(bad)).write.parquet(f"{rest}/{name}.parquet")
    store, want = (TableStore(spark, str(tmp_path / n), fresh=True) for n in ("facts", "want"))
    replay_loads(spark, path, store)
    replay_loads(spark, rest, want)
    assert not withdrawal.withdraw(store, cat.title_loads, cat.credit_loads, "never loaded")
    assert withdrawal.withdraw(store, cat.title_loads, cat.credit_loads, bad)
    for fact in FACT_KEYS:
        got, expected = store.read(fact), want.read(fact)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty(), fact
    assert not withdrawal.withdraw(store, cat.title_loads, cat.credit_loads, bad)
