"""Headed CSV snapshots: quoted text survives, tokens become NULL, a round trip is lossless.

The file contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reelflow.sources.csv_files import read_csv_snapshot, write_csv_snapshot

TITLES = (
    "id,title,type,description,release_year,age_certification\n"
    't1,Alpha,MOVIE,"One, ""two""\nthree",1999," PG "\n'
    "t2,None,SHOW,b,2020,\n"
    "t3,NA,MOVIE,,2005,N/A\n"
)


def write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "titles.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_read_keeps_quoted_text_and_nulls_tokens(spark):
    df = read_csv_snapshot(spark, write_text(TITLES))
    assert df.columns == ["ID", "TITLE", "TYPE", "DESCRIPTION", "RELEASE_YEAR", "AGE_CERTIFICATION"]
    rows = {r["ID"]: r for r in df.collect()}
    assert rows["t1"]["DESCRIPTION"] == 'One, "two"\nthree'
    assert rows["t1"]["AGE_CERTIFICATION"] == " PG "
    assert rows["t2"]["TITLE"] is None and rows["t3"]["TITLE"] is None
    assert rows["t3"]["DESCRIPTION"] is None and rows["t3"]["AGE_CERTIFICATION"] is None


def test_long_record_fails_by_default(spark):
    folder = write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_csv_snapshot(spark, folder).collect()
    assert read_csv_snapshot(spark, folder, mode="PERMISSIVE").count() == 1


def test_round_trip_changes_only_empty_strings(spark):
    rows = [("t1", 'A, "b"\nc', " padded ", ""), ("t2", "plain", None, "x")]
    df = spark.createDataFrame(rows, "ID string, TITLE string, NOTE string, TAG string")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv_snapshot(df, folder, files=1)
    back = {r["ID"]: tuple(r) for r in read_csv_snapshot(spark, folder).collect()}
    assert back == {"t1": ("t1", 'A, "b"\nc', " padded ", None), "t2": ("t2", "plain", None, "x")}
