"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelflow.llm.periodic_runs import collapse_runs, collapse_slice, summarise_runs


def every_run(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, repeats * period):
                found.setdefault((i, j + period - i), period)
            i = max(i + 1, j + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    lost = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in lost)


@pytest.mark.parametrize("least, repeats", [(6, 4), (3, 2), (4, 3), (10, 2)])
def test_runs_equal_a_search_of_all_periods(least, repeats):
    draw = random.Random(least)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = draw.choices("abcde"[: draw.choice([1, 2, 3, 5])], k=draw.randint(0, 50))
            if words and draw.random() < 0.6:
                a = draw.randrange(len(words))
                p = draw.randint(1, (len(words) - a) // 3 + 1)
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
            texts.append(words + draw.choices("abx", k=draw.randint(0, 4)))
        for words, got in zip(texts, collapse_slice([" ".join(t) for t in texts], least, repeats), strict=True):
            runs = every_run(words, least, repeats)
            assert [tuple(r.values()) for r in got["runs"]] == runs
            assert got["collapsed"] == without_repeats(words, runs)


def test_rows_and_columns_are_kept(spark):
    docs = spark.createDataFrame(
        [(1, "x " + "ha " * 9 + "y", "a"), (1, None, "b"), (None, "", "c"), (2, "\t no break \n", "d"), (3, "ha " * 30_000, "e")],
        "doc_id int, text string, runs string",
    )
    got = {(r["doc_id"], r["text"] and len(r["text"])): r for r in collapse_runs(docs).collect()}
    assert len(got) == 5
    assert [tuple(r) for r in got[1, 30]["runs"]] == [(1, 9, 1)] and got[1, 30]["collapsed"] == "x ha y"
    assert got[1, None]["runs"] == got[None, ""]["runs"] == [] and got[1, None]["collapsed"] == ""
    assert got[2, 12]["collapsed"] == "no break"
    assert [tuple(r) for r in got[3, 90_000]["runs"]] == [(0, 30_000, 1)] and got[3, 90_000]["collapsed"] == "ha"
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_that_repeats_most(spark):
    text = "a b a b a b a b c " + "d " * 7 + "e " * 7
    docs = spark.createDataFrame([(1, text), (2, "none here"), (3, None)], "doc_id long, text string")
    one, two, three = sorted(summarise_runs(docs).collect())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one) == (1, 3, 9, 7, 1, 7000, digest("0,8,2\n9,7,1\n16,7,1\n"), digest("a b c d e"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("none here"))
    assert tuple(three)[6:] == (digest(""), digest(""))
