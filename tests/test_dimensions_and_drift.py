"""Lasting keys, and the comparison of tables as bags of rows."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from reelflow.plans.dimensions import register_load
from reelflow.plans.drift import differing_keys
from reelflow.sources.store import TableStore


def test_members_keep_their_keys_even_when_hashes_clash(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), fresh=True)
    days = [_dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    loads = [["a", "b", ""], ["c", "d", "e", "f", "b"], ["a", "g", "h"]]
    before = {}
    for at, names in zip(days, loads, strict=True):
        rows = [("person", n) for n in names * 2] + [("genre", n) for n in names]
        register_load(store, spark.createDataFrame(rows, "dimension string, member string"), at, key_range=16)
        keys = {(r["dimension"], r["member"]): r["member_key"] for r in store.read("members").collect()}
        assert before.items() <= keys.items()
        assert max(Counter((d, k) for (d, _), k in keys.items()).values()) == 1
        before = keys
    seen = {r["member"]: (r["first_loaded_at"], r["last_loaded_at"]) for r in store.read("members").where("dimension = 'genre'").collect()}
    assert len(before) == 18 and seen["a"] == (days[0], days[2]) and seen[""] == (days[0],) * 2 and seen["g"] == (days[2],) * 2


def test_tables_differ_by_key_as_bags_of_rows(spark):
    old = [("a", 1), ("a", 1), ("b", None), ("c", 1), ("d", 1), ("d", 2), ("e", 1)]
    new = [("a", 1), ("b", None), ("c", 2), ("d", 2), ("d", 1), ("f", 1)]
    frame = lambda rows: spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "k string, v int, _updated_at int")
    got = {tuple(r) for r in differing_keys(frame(old), frame(new), ("k",)).collect()}
    assert got == {("a", "different"), ("c", "different"), ("e", "stale"), ("f", "missing")}
