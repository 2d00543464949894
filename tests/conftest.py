"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample catalogues (sf0.001, sf0.01, sf0.1 and odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from reelflow.session import build_session

LOAD_TABLES = ("title_loads", "credit_loads", "landed_files", "quality_rules")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="reelflow-tests", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.sql.shuffle.partitions": "8"},
    )
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LOAD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def rows_match(got: list[tuple], want: list[tuple]) -> bool:
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        if len(g) != len(w):
            return False
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif a != b:
                return False
    return True


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, columns in order."""
    want = con.execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert spark_df.columns == want_cols
    got = normalised_rows([tuple(r) for r in spark_df.collect()])
    want = normalised_rows(want_rows)
    assert rows_match(got, want), (len(got), len(want), [r for r in got if r not in want][:3],
                                   [r for r in want if r not in got][:3])
