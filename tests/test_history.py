"""Snapshot comparison and type-2 history against a direct Python computation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reelflow.plans import refresh
from reelflow.sources.tables import TITLE_COLUMNS
from tests.conftest import data_dir

MISSING = {"", "NaN", "nan", "-NaN", "-nan", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "None", "#N/A",
           "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"}


def lines_by_load(spark, folder):
    loads = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{folder}/title_loads.parquet").collect():
        line = tuple(None if r[c] is None or r[c] in MISSING else r[c] for c in TITLE_COLUMNS)
        if line[0] is None:
            continue
        loads[r["_loaded_at"]][line[0]].append(line)
    return loads


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_change_detection(spark, name):
    folder = data_dir(name)
    loads = lines_by_load(spark, folder)
    prev_t, last_t = sorted(loads)[-2:]
    prev, last = loads[prev_t], loads[last_t]
    want = {}
    for key in set(prev) | set(last):
        if key not in prev:
            want[key] = ("inserted", None)
        elif key not in last:
            want[key] = ("deleted", None)
        elif Counter(prev[key]) != Counter(last[key]):
            cols = None
            if len(prev[key]) == 1 and len(last[key]) == 1:
                cols = sum(a != b for a, b in zip(prev[key][0], last[key][0]))
            want[key] = ("updated", cols)
    got = {r["id"]: (r["status"], r["changed_columns"]) for r in refresh.title_change_detection(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_versions(spark, name):
    folder = data_dir(name)
    loads = lines_by_load(spark, folder)
    times = sorted(loads)
    want = Counter()
    keys = {k for t in times for k in loads[t]}
    for key in keys:
        contents = [frozenset(loads[t][key]) if key in loads[t] else None for t in times]
        i = 0
        while i < len(times):
            if contents[i] is None:
                i += 1
                continue
            j = i
            while j + 1 < len(times) and contents[j + 1] == contents[i]:
                j += 1
            valid_to = times[j + 1] if j + 1 < len(times) else None
            for line in contents[i]:
                want[(times[i], valid_to) + line] += 1
            i = j + 1
    got = Counter(tuple(r) for r in refresh.title_history_scd2(spark, folder).collect())
    assert got == want
