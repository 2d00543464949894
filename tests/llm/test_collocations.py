"""Mined phrases against counting every phrase of the texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelflow.llm import collocations
from reelflow.llm.collocations import mine_collocations


def every_phrase(rows, least, longest, keep):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = set()
    for (lang, phrase), a in frequent.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if a >= counts[lang, phrase[i : i + size]]:
                    inside.add((lang, phrase[i : i + size]))
    found = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in inside:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k], totals[lang]))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, best in found.items() for rank, (score, a, phrase, l, r, n) in enumerate(sorted(best)[:keep], 1)
    }


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    common = [f"w{i}" for i in range(30)] + ["É", "über", "\x1fx"]
    names = [" ".join(draw.choices(["new", "york", "city", "Hall", "of", "fame", "zürich"], k=draw.randint(2, 5))) for _ in range(12)]
    out = []
    for _ in range(700):
        words = [draw.choice(names) if draw.random() < 0.15 else draw.choice(common) for _ in range(draw.randint(0, 60))]
        out.append((draw.choice(["en", "en", "de", None]), "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for w in words)))
    return out + [("en", None), ("fr", ""), ("fr", "too few words"), ("en", "ha ha ha ha ha ha ha. " * 40)]


@pytest.mark.parametrize("keep, frontier", [(2000, 200_000), (5, 25)])
def test_phrases_equal_counting_everything(spark, rows, keep, frontier):
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = {tuple(r) for r in mine_collocations(docs, least=20, keep=keep, frontier=frontier).collect()}
    assert got == every_phrase(rows, 20, 5, keep)


def test_pairs_of_many_words_are_counted_in_parts(spark, rows, monkeypatch):
    first_words, stored = [], collocations.stored

    def keep_words(df, purpose):
        table = stored(df, purpose)
        if purpose == "phrase-counts":
            first_words.append({(r["lang"], r["phrase"].split(" ")[0]) for r in table.collect()})
        return table

    monkeypatch.setattr(collocations, "stored", keep_words)
    monkeypatch.setattr(collocations, "FEW_WORDS", 10)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in mine_collocations(docs, least=20).collect()} == every_phrase(rows, 20, 5, 2000)
    assert first_words[0] and first_words[1] and not first_words[0] & first_words[1]


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
