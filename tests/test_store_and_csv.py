"""The versioned table store and the CSV body splitter."""

from __future__ import annotations

import csv
import io
import tempfile

import pytest
from pyspark.sql import functions as F
from reelflow.sources.store import TableStore


def store(spark, fresh=True):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"), fresh=fresh)


def test_replace_and_append(spark):
    s = store(spark)
    assert s.read("t") is None
    s.append("t", spark.range(3))
    s.append("t", spark.range(2))
    assert s.read("t").count() == 5 and s.row_count("t") == 5
    s.replace("t", spark.range(4))
    assert s.read("t").count() == 4
    s.append("t", spark.range(1))
    assert s.row_count("t") == 5


def test_failed_write_leaves_table_unchanged(spark):
    s = store(spark)
    s.replace("t", spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception):
        s.replace("t", bad)
    assert s.read("t").count() == 3


def test_transaction_publishes_both_tables_or_neither(spark):
    s = store(spark)
    txn = s.transaction()
    txn.replace("a", spark.range(2))
    txn.replace("b", spark.range(3))
    # Nothing is visible before the commit, to this store or a fresh reader.
    assert s.read("a") is None and TableStore(spark, s.root).read("b") is None
    txn.commit()
    reader = TableStore(spark, s.root)
    assert reader.read("a").count() == 2 and reader.read("b").count() == 3


def test_reopened_store_sees_commits_and_tags(spark):
    s = store(spark)
    s.replace("t", spark.range(2), tag="first")
    s.replace("t", spark.range(7), tag="second")
    again = TableStore(spark, s.root)
    assert again.tags("t") == ["first", "second"]
    assert again.read("t").count() == 7 and again.latest_version("t") == 2


def test_empty_partitioned_write_reads_back_empty(spark):
    s = store(spark)
    s.append("p", spark.createDataFrame([], "k string, v long"), partition_by=["k"])
    assert s.read("p").count() == 0
    s.append("p", spark.createDataFrame([("a", 1)], "k string, v long"), partition_by=["k"])
    assert s.read("p").count() == 1


BODIES = [
    # Made-up CSV bodies: quoted commas, doubled quotes, quoted newlines, blank lines,
    # short and long records, a missing final newline.
    'a,b,c\n1,"x, y",3\n2,"say ""hi""",4\n',
    'a,b\n1,"two\nlines"\n\n3,4',
    "h1,h2,h3\nshort\nok,ok,ok\ntoo,many,fields,here\n",
    "only,header\n",
    "",
]
