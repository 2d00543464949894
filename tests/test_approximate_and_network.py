"""Approximate, sampled, learned and network queries checked against exact answers."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators import graph
from reelflow.plans import learning, models, network, reports
from reelflow.plans.context import Catalog
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.01")


def test_distinct_actors_within_five_percent(spark, small):
    actors = Catalog(spark, small).latest.actors
    exact = {r[0]: r[1] for r in actors.groupBy("genre").agg(F.countDistinct("actor_name")).collect()}
    got = {r[0]: r[1] for r in reports.approx_distinct_actors_per_genre(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_score_quantiles_rank_error(spark, small):
    pop = Catalog(spark, small).latest.popularity.where("imdb_score IS NOT NULL")
    scores = collections.defaultdict(list)
    for r in models.title_genres(pop, "imdb_score").select("genre", "imdb_score").collect():
        scores[r[0]].append(r[1])
    got = {r[0]: (r[1], r[2]) for r in reports.approx_score_quantiles(spark, small).collect()}
    assert set(got) == set(scores)
    for g, values in scores.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9), got[g]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_bounds(spark, small):
    stage = Catalog(spark, small).latest.details
    sample = reports.stratified_title_sample(spark, small)
    sizes = {r[0]: r[1] for r in stage.groupBy("type").count().collect()}
    drawn = {r[0]: r[1] for r in sample.groupBy("type").count().collect()}
    for t, n in sizes.items():
        assert abs(drawn.get(t, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sample.exceptAll(stage).count() == 0


def test_heavy_hitters_with_a_value_holding_a_third(spark):
    # Made-up skewed values spread over several partitions.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)] + ["warm"] * 150
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(6)
    found = {r[0]: r[1] for r in reports.frequent_values(df, "name", 0.01, 0.0005).collect()}
    total = len(values)
    exact = collections.Counter(values)
    assert {"hot", "warm"} <= set(found)
    assert all(exact[v] >= 0.005 * total for v in found)
    assert all(abs(found[v] - exact[v]) <= 0.001 * total for v in found)


def test_top_people_bounds(spark, small):
    credits = models.credits_stage(Catalog(spark, small).raw_credits_latest)
    n = credits.count()
    exact = {r[0]: r[1] for r in credits.groupBy("name").count().collect()}
    got = {r[0]: r[1] for r in reports.approx_top_people(spark, small).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


@pytest.fixture(scope="module")
def cast_graph(spark):
    root = data_dir("sf0.001")
    rows = models.credits_stage(Catalog(spark, root).raw_credits_latest).where("role = 'ACTOR'").select(
        "id", "name").distinct().collect()
    titles = collections.defaultdict(set)
    for r in rows:
        titles[r["id"]].add(r["name"])
    shared = collections.Counter()
    for ns in titles.values():
        for a, b in itertools.combinations(sorted(ns), 2):
            shared[(a, b)] += 1
    return root, sorted({r["name"] for r in rows}), shared


def test_costar_pairs_are_exact(spark, cast_graph):
    root, _, shared = cast_graph
    got = {(r[0], r[1]): r[2] for r in network.costar_pairs(spark, root).collect()}
    assert got == {k: v for k, v in shared.items() if v >= 2}


def test_costar_pairs_with_titles_that_many_share(spark):
    # Made-up casts: everyone is in the first title, a third in the second, the rest are small or equal in size.
    draw = random.Random(5)
    people = [f"p{i:02}" for i in range(60)]
    casts = [people, people[::3], people[:20], *(draw.sample(people, draw.choice((1, 2, 4, 4, 9))) for _ in range(40))]
    rows = [(f"t{n}", p) for n, cast in enumerate(casts) for p in cast]
    want = collections.Counter(pair for cast in casts for pair in itertools.combinations(sorted(cast), 2))
    found = graph.shared_title_counts(spark.createDataFrame(rows, "id string, name string")).collect()
    assert len(found) == len({(r[0], r[1]) for r in found})
    assert {(r[0], r[1]): r[2] for r in found} == {k: v for k, v in want.items() if v >= 2}


def test_components_match_union_find(spark, cast_graph):
    root, names, shared = cast_graph
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in shared:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r[0]: (r[1], r[2]) for r in network.collaboration_components(spark, root).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, cast_graph):
    root, names, shared = cast_graph
    idx = {n: i for i, n in enumerate(names)}
    nbr = collections.defaultdict(set)
    for a, b in shared:
        nbr[a].add(b)
        nbr[b].add(a)
    n = len(names)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = np.array([r[idx[v]] / len(nbr[v]) if nbr[v] else 0.0 for v in names])
        dangling = sum(r[idx[v]] for v in names if not nbr[v])
        new = np.array([0.15 / n + 0.85 * (sum(x[idx[u]] for u in nbr[v]) + dangling / n) for v in names])
        done = np.abs(new - r).sum() < 1e-14
        r = new
        if done:
            break
    got = {row[0]: row[1] for row in network.collaboration_rank(spark, root).collect()}
    assert set(got) == set(names)
    assert max(abs(got[v] - r[idx[v]]) for v in names) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_of_a_long_chain_needs_few_rounds(spark):
    # Made-up casts: each person shares one title with the next; repeating the walk takes over 100 rounds here.
    n = 12
    members = spark.createDataFrame([(f"t{k:02}", f"p{k + j:02}") for k in range(n - 1) for j in (0, 1)], "id string, name string")
    none = spark.createDataFrame([], "name_a string, name_b string, titles_together long")
    links = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    want = np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.full(n, 0.15 / n))
    got = {r["name"]: r["score"] for r in graph.random_walk_rank(members, none, max_rounds=30).collect()}
    assert [got[f"p{k:02}"] for k in range(n)] == pytest.approx(list(want), abs=1e-10)


def test_numbers_rise_in_the_given_order(spark):
    rows = spark.range(500).select(F.concat(F.lit("n"), F.lpad("id", 4, "0")).alias("name")).repartition(7)
    found = graph.numbered(rows, "name").orderBy("number").collect()
    assert [r["name"] for r in found] == [f"n{k:04}" for k in range(500)]
    assert len({r["number"] for r in found}) == 500


def test_values_spread_to_everyone_on_the_same_titles(spark):
    # Made-up casts: a and b share t1; b, c and d share t2.
    casts = {"t1": "ab", "t2": "bcd"}
    shared = graph.SharedTitles(spark.createDataFrame([(t, p) for t, cast in casts.items() for p in cast], "id string, name string"))
    one = {"a": 1.0, "b": 10.0, "c": 100.0, "d": 1000.0}
    values = shared.people.join(spark.createDataFrame(list(one.items()), "name string, v double"), "name").select("p", "v")
    sums = shared.spread(values).groupBy("p").agg(F.sum("v").alias("v")).join(shared.people, "p")
    assert {r["name"]: (r["titles"], r["v"]) for r in sums.collect()} == {
        "a": (1, 11.0), "b": (2, 1121.0), "c": (1, 1110.0), "d": (1, 1110.0)
    }
    shared.release()


def test_genre_tagger_beats_most_frequent_genre(spark, small):
    details = Catalog(spark, small).latest.details.where("description IS NOT NULL")
    labelled = details.select("id", learning.genre_labels().alias("labels")).where(F.size("labels") > 0)
    hold = labelled.where(learning.is_holdout())
    actual = hold.select("id", F.explode("labels").alias("genre"))
    top = labelled.where(~learning.is_holdout()).select(F.explode("labels").alias("g")).groupBy("g").count() \
        .orderBy(F.desc("count"), "g").first()[0]
    baseline = learning.micro_f1(hold.select("id", F.lit(top).alias("genre")), actual)
    predicted = learning.genre_tagger(spark, small).join(hold.select("id"), "id", "left_semi")
    assert learning.micro_f1(predicted, actual) >= baseline + 0.1


def test_score_model_beats_training_mean(spark, small):
    pop = Catalog(spark, small).latest.popularity
    labelled = pop.where(F.col("imdb_score").between(0, 10))
    mean = labelled.where(~learning.is_holdout()).agg(F.avg("imdb_score")).first()[0]
    hold = labelled.where(learning.is_holdout()).select("id", "imdb_score").distinct()
    preds = learning.imdb_score_model(spark, small).distinct()
    scored = hold.join(preds, "id")
    model_rmse = learning.rmse(scored, prediction="predicted_score")
    base_rmse = learning.rmse(hold.withColumn("prediction", F.lit(mean)))
    assert model_rmse <= 0.8 * base_rmse
    assert preds.count() > 0 and learning.imdb_score_model(spark, small).count() == pop.count()
