"""Streaming over the landing area: several micro-batches, restarts, odd files.

Landed files are written as several Parquet files in landing order so each becomes its
own micro-batch. Expected results are computed independently with Python's csv module.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
from collections import defaultdict

import pytest

from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS

MISSING = {"", "NaN", "nan", "-NaN", "-nan", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "None", "#N/A",
           "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"}


def first_arrivals(rows):
    best = {}
    for r in rows:
        key = (r["landed_at"], r["arrival_id"])
        if r["path"] not in best or key < best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return [v[1] for v in best.values()]


def parse(body):
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    header, data = recs[0], recs[1:]
    return header, data, any(len(r) > len(header) for r in data)


def expected_ingest(rows):
    out = defaultdict(lambda: [0, 0, 0])
    accepted_kinds = defaultdict(set)
    for r in first_arrivals(rows):
        _, data, rejected = parse(r["body"])
        stats = out[(r["batch_id"], r["kind"])]
        if rejected:
            stats[1] += 1
        else:
            stats[0] += 1
            stats[2] += len(data)
            accepted_kinds[r["batch_id"]].add(r["kind"])
    return {k: (v[0], v[1], v[2], len(accepted_kinds[k[0]]) == 2) for k, v in out.items()}


def landed_rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/landed_files.parquet").collect()]


def _made_up_landing():
    """Landed files made up for the test: redelivery, a rejected file, odd headers."""
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    title_header = ",".join(c.upper() for c in TITLE_COLUMNS) + ",SOURCE_TAG"
    good_titles = (
        title_header + "\n"
        + 'x1,"A, ""quoted""\nTitle",MOVIE,d,2001,PG,90,"[\'drama\']",[\'US\'],,tt1,7.0,10.0,1.5,7.1,feed\n'
        + "x2,B,SHOW,d,2002,,45,\"['comedy', 'drama']\",[],2.0,tt2,6.0,5.0,2.5,6.2,feed\n"
        + "x3,C,SPECIAL,d,2003\n"
    )
    long_titles = "Id,Title,Type\nx9,Z,MOVIE,extra\n"
    credits = "id,name,character,role\nx1,Ann,Cop,ACTOR\nx2, ann ,Aunt,ACTOR\nx2,Bo,,DIRECTOR\nx3,Cy,Kid,actor\n"
    credits_v2 = "id,name,character,role\nx1,Someone Else,Cop,ACTOR\n"
    rows = [
        (1, "landing/titles/batch=b1/file-0.csv", "titles", "b1", t0, len(good_titles), good_titles),
        (2, "landing/credits/batch=b1/file-0.csv", "credits", "b1", t0 + dt.timedelta(hours=7), len(credits), credits),
        (3, "landing/titles/batch=b1/file-1.csv", "titles", "b1", t0 + dt.timedelta(hours=1), len(long_titles),
         long_titles),
        (4, "landing/credits/batch=b1/file-0.csv", "credits", "b1", t0 + dt.timedelta(hours=8), len(credits_v2),
         credits_v2),
        (5, "landing/titles/batch=b2/file-0.csv", "titles", "b2", t0 + dt.timedelta(days=1), len(good_titles),
         good_titles),
    ]
    names = ["arrival_id", "path", "kind", "batch_id", "landed_at", "size_bytes", "body"]
    return [dict(zip(names, r)) for r in rows]


def test_columns_are_the_title_and_credit_columns():
    assert len(TITLE_COLUMNS) == 15 and len(CREDIT_COLUMNS) == 4
