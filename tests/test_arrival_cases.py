"""Landing tables in several layouts, batches that finish out of order, loads stamped apart, long fields.

The files and titles are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from reelflow.plans.context import Catalog
from reelflow.session import fresh_run_folder
from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS
from tests.conftest import normalised_rows

DAY = dt.datetime(2026, 3, 1, 6)


def title_file(title_id: str) -> str:
    row = {"id": title_id, "title": f"Title {title_id}", "type": "MOVIE", "genres": "['drama']", "release_year": "2020"}
    return ",".join(TITLE_COLUMNS) + "\n" + ",".join(f'"{row.get(c, "")}"' for c in TITLE_COLUMNS) + "\n"


def credit_file(title_id: str) -> str:
    return f"id,name,character,role\n{title_id},Actor {title_id},Self,ACTOR\n"


def _made(folder: str):
    import pathlib

    path = pathlib.Path(folder.removeprefix("file://").removeprefix("file:"))
    path.mkdir(parents=True)
    return path


def test_credits_come_from_their_own_latest_load(spark):
    """Credits stamped half a minute after the titles give the same facts as equal stamps."""
    facts = []
    for delay in (0, 30):
        folder = fresh_run_folder(spark, "stamps")
        title = {"id": "tm1", "title": "A", "type": "MOVIE", "genres": "['drama']"}
        spark.createDataFrame(
            [("l1", DAY, *(title.get(c) for c in TITLE_COLUMNS))],
            "load_id string, _loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TITLE_COLUMNS),
        ).write.parquet(f"{folder}/title_loads.parquet")
        spark.createDataFrame(
            [("l1", DAY + dt.timedelta(seconds=delay), "tm1", "An Actor", "Self", "ACTOR")],
            "load_id string, _loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CREDIT_COLUMNS),
        ).write.parquet(f"{folder}/credit_loads.parquet")
        facts.append(normalised_rows(map(tuple, Catalog(spark, folder).latest.actors.collect())))
    assert facts[0] and facts[0] == facts[1]
