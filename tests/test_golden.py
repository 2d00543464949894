"""A hand-made two-day catalogue with known stage, fact and quality results.

All titles, people and scores here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.plans import models, quality_runs, refresh
from reelflow.plans.context import LoadBuild
from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS
from tests.conftest import data_dir

DAY1 = dt.datetime(2024, 1, 1, 0, 0, 0)
DAY2 = dt.datetime(2024, 1, 1, 23, 0, 0)

TITLES_DAY1 = [
    ("t1", "Alpha", "MOVIE", 'One, "two"\nthree', "1999", " PG ", "100", "['drama', 'crime']", "['US']", "",
     "tt1", "8.1", "1200.0", "10.5", "7.9"),
    ("t2", "Beta", "SHOW", "b", "2020", "TV-MA", "45", "['drama']", "['gb', 'fr']", "3.0", "", "", "", "2.5", ""),
    ("t3", "Gamma", "MOVIE", "c", "2005", "  ", "90", "[]", "[]", "", "tt3", "10.0", "5.0", "0.6", "0.0"),
    ("t4", "", "MOVIE", "d", "2001", "", "80", "['drama']", "['US']", "", "tt4", "5.0", "7.0", "1.0", "5.0"),
    ("t5", "Delta", "MOVIE", "e", "1899", "R", "70", "", "['US']", "", "tt5", "10.5", "9.0", "1.0", "6.0"),
    ("t6", "Omega", "MOVIE", "f", "2030", "R", "60", "['drama', 'comedy']", "['US']", "", "tt6", "6.0", "11.0",
     "1.0", "6.0"),
    ("", "Ghost", "SHOW", "g", "2010", "", "30", "['drama']", "['US']", "1.0", "", "", "", "", ""),
]
CREDITS_DAY1 = [
    ("t1", "Ann Lee", "Cop", "ACTOR"), ("t1", " ann lee ", "Cop", "ACTOR"), ("t1", "Ann Lee", "Twin", "ACTOR"),
    ("t2", "Ann Lee", "", "ACTOR"), ("t1", "Bo Ray", "", "DIRECTOR"), ("t2", "Cy Fox", "Doc", "actor"),
    ("t3", "Cy Fox", "Kid", "ACTOR"), ("t4", "Cy Fox", "Pilot", "ACTOR"), ("t9", "Di Orr", "Spy", "ACTOR"),
    ("t6", "", "Extra", "ACTOR"), ("", "Ed Poe", "Cook", "ACTOR"),
]


def _day2_titles():
    rows = []
    for r in TITLES_DAY1:
        if r[0] == "t6":
            continue
        if r[0] == "t1":
            r = r[:11] + ("8.4",) + r[12:]
        rows.append(r)
    rows.append(("t7", "Nova", "SHOW", "h", "2022", "TV-MA", "50", "['horror']", "['US']", "1.0", "tt7", "7.0",
                 "20.0", "3.0", "7.0"))
    return rows


CREDITS_DAY2 = CREDITS_DAY1 + [("t2", "Ann Lee", "Aunt", "ACTOR"), ("t7", "Gus Kim", "Host", "ACTOR")]


def build(spark, titles, credits, at, run_ts=None) -> LoadBuild:
    t_schema = "_loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TITLE_COLUMNS)
    c_schema = "_loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CREDIT_COLUMNS)
    t = spark.createDataFrame([(at,) + r for r in titles], t_schema)
    c = spark.createDataFrame([(at,) + r for r in credits], c_schema)
    return LoadBuild(t, c, at, run_ts)


@pytest.fixture(scope="module")
def day1(spark):
    return build(spark, TITLES_DAY1, CREDITS_DAY1, DAY1)


@pytest.fixture(scope="module")
def day2(spark):
    return build(spark, _day2_titles(), CREDITS_DAY2, DAY2)


def test_raw_keeps_quoted_text(day1):
    row = day1.raw_titles.where("id = 't1'").first()
    assert row["description"] == 'One, "two"\nthree'
    assert day1.raw_titles.count() == 7 and day1.raw_credits.count() == 11


def test_show_details_stage(day1):
    rows = {r["id"]: r for r in day1.details.collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t5", "t6"]
    assert rows["t1"]["age_certification"] == "PG" and rows["t1"]["genres"] == "DRAMA, CRIME"
    assert rows["t2"]["production_countries"] == "GB, FR" and rows["t2"]["seasons"] == 3
    assert rows["t3"]["age_certification"] is None and rows["t3"]["genres"] == ""
    assert rows["t5"]["genres"] is None
    assert all(r["_loaded_at"] == DAY1 for r in rows.values())


def test_credits_stage(day1):
    rows = sorted((r["id"], r["name"], r["role"], r["character"]) for r in day1.credits.collect())
    assert rows == sorted([
        ("t1", "ANN LEE", "ACTOR", "Cop"), ("t1", "ANN LEE", "ACTOR", "Twin"), ("t2", "ANN LEE", "ACTOR", None),
        ("t1", "BO RAY", "DIRECTOR", None), ("t3", "CY FOX", "ACTOR", "Kid"), ("t4", "CY FOX", "ACTOR", "Pilot"),
        ("t9", "DI ORR", "ACTOR", "Spy"),
    ], key=str)


def test_scores_and_popularity(day1):
    scores = {r["id"]: r for r in day1.scores.collect()}
    assert sorted(scores) == ["t1", "t2", "t3", "t4", "t5", "t6"]
    assert scores["t1"]["imdb_votes"] == 1200
    t2 = scores["t2"]
    assert (t2["imdb_id"], t2["imdb_score"], t2["imdb_votes"], t2["tmdb_score"]) == (None, None, None, None)
    assert t2["tmdb_popularity"] == 2.5
    pop = {r["id"]: r for r in day1.popularity.collect()}
    assert sorted(pop) == ["t1", "t2", "t3", "t5", "t6"]
    assert pop["t2"]["imdb_score"] is None


def test_actor_fact(day1):
    rows = sorted((r[0], r[1], r[2]) for r in day1.actors.select("genre", "actor_name", "total_performances").collect())
    assert rows == sorted([("DRAMA", "ANN LEE", 3), ("CRIME", "ANN LEE", 2), ("", "CY FOX", 1)])


def test_content_share_fact(day1):
    rows = {r["genre"]: tuple(r)[1:6] for r in day1.shares.collect()}
    assert rows == {
        "DRAMA": (2, 1, 3, 66.7, 33.3),
        "CRIME": (1, 0, 1, 100.0, 0.0),
        "COMEDY": (1, 0, 1, 100.0, 0.0),
        "": (1, 0, 1, 100.0, 0.0),
    }


def test_special_type_counts_only_in_total(spark):
    titles = [("x1", "X", "SPECIAL", "d", "2000", "", "10", "['odd']", "[]", "", "", "", "", "", "")]
    b = build(spark, titles, [], DAY1)
    assert tuple(b.shares.first())[:6] == ("ODD", 0, 0, 1, 0.0, 0.0)


def test_repeated_id_squares_popularity_rows(spark):
    titles = [TITLES_DAY1[0], TITLES_DAY1[0]]
    assert build(spark, titles, [], DAY1).popularity.count() == 4


def test_day2_refreshes(day1, day2):
    pop = refresh.refresh_popularity(day1.popularity, day2)
    rows = {r["id"]: r for r in pop.collect()}
    assert len(rows) == 6 and pop.count() == 6
    assert rows["t1"]["imdb_score"] == 8.4 and rows["t7"]["_updated_at"] == DAY2
    assert rows["t6"]["_updated_at"] == DAY1

    shares = {r["genre"]: r for r in refresh.refresh_content_share(day1.shares, day2).collect()}
    assert len(shares) == 5
    assert tuple(shares["DRAMA"])[1:6] == (1, 1, 2, 50.0, 50.0)
    assert tuple(shares["HORROR"])[1:6] == (0, 1, 1, 0.0, 100.0)
    assert shares["COMEDY"]["_updated_at"] == DAY1

    actors = {(r[0], r[1]): r for r in refresh.refresh_actors(day1.actors, day2).collect()}
    assert len(actors) == 4
    assert actors[("DRAMA", "ANN LEE")]["total_performances"] == 4
    assert actors[("HORROR", "GUS KIM")]["total_performances"] == 1


def test_day2_lookback_never_inserts(spark, day1, day2):
    looked = {(r[0], r[1]): r for r in refresh.refresh_actors_lookback(day1.actors, day2).collect()}
    assert len(looked) == 3 and ("HORROR", "GUS KIM") not in looked
    assert looked[("DRAMA", "ANN LEE")]["total_performances"] == 4
    later = build(spark, _day2_titles(), CREDITS_DAY2, DAY2, run_ts=dt.datetime(2024, 1, 2, 0, 0, 0))
    unchanged = {(r[0], r[1]): tuple(r) for r in refresh.refresh_actors_lookback(day1.actors, later).collect()}
    assert unchanged == {(r[0], r[1]): tuple(r) for r in day1.actors.collect()}


def test_merging_a_delta_twice_changes_nothing(day1, day2):
    once = refresh.refresh_popularity(day1.popularity, day2)
    twice = refresh.refresh_popularity(once, day2)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_quality_suite_on_day1(spark, day1):
    rules = spark.read.parquet(f"{data_dir('sf0.001')}/quality_rules.parquet")
    report = quality_runs.suite_report(rules, day1)
    totals = quality_runs.suite_totals(report)
    assert totals == {"pass": 33, "warn": 1, "error": 6}
    failing = {(r["model"], r["column_name"], r["test"]): (r["failures"], r["status"])
               for r in report.where("status != 'pass'").collect()}
    assert failing == {
        ("titles_raw", "title", "not_null"): (1, "warn"),
        ("titles_raw", "id", "not_null"): (1, "error"),
        ("credits_raw", "id", "not_null"): (1, "error"),
        ("credits_raw", "name", "not_null"): (1, "error"),
        ("credits_raw", "role", "accepted_values"): (1, "error"),
        ("show_details_stage", "release_year", "accepted_range"): (1, "error"),
        ("popularity_fact", "imdb_score", "accepted_range"): (1, "error"),
    }
    gate = {r["model"]: r["written"] for r in quality_runs.gate_decisions(report).collect()}
    assert gate == {"popularity_fact": False, "actors_dominating_fact": False, "content_type_share_fact": False}
    with pytest.raises(quality_runs.QualityFailure):
        quality_runs.raise_on_error(report)


def test_director_counterpart(day1):
    rows = models.actor_genre_counts(day1.details, day1.credits, role="DIRECTOR").collect()
    assert sorted(tuple(r) for r in rows) == [("CRIME", "BO RAY", 1), ("DRAMA", "BO RAY", 1)]


def test_freshness_boundaries(spark):
    from reelflow.operators.quality import freshness_status

    run = dt.datetime(2024, 1, 3, 0, 0, 0)
    ages = [dt.timedelta(hours=25), dt.timedelta(hours=25, seconds=1), dt.timedelta(hours=49),
            dt.timedelta(hours=49, seconds=1)]
    df = spark.createDataFrame([(run - a,) for a in ages] + [(None,)], "m timestamp_ntz")
    _, status = freshness_status(F.col("m"), run, 25, 49)
    assert [r[0] for r in df.select(status).collect()] == ["pass", "warn", "warn", "error", "error"]
