"""Writing the layers of one load into a table store and reading them back as models.

Each layer is built from the stored layer below it, so the stages are computed once
and shared by the three facts, and checks over many rules read stored tables
instead of recomputing the models for every rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from reelflow.operators.incremental import merge_upsert
from reelflow.plans import models
from reelflow.sources import tables
from reelflow.sources.store import TableStore

RAW_TABLES = ("titles_raw", "credits_raw")
STAGE_TABLES = ("show_details_stage", "credits_stage", "scores_votes_stage")
FACT_TABLES = ("popularity_fact", "actors_dominating_fact", "content_type_share_fact")


class StoredModels:
    """The tables of a store under their model names, for quality rules."""

    def __init__(self, store: TableStore):
        self.store = store

    def model(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise KeyError(f"table {name} has not been written")
        return df


def load_raw(store: TableStore, title_rows: DataFrame, credit_rows: DataFrame) -> dict[str, int]:
    """Replace both raw tables with one load (missing tokens as NULL), in one commit."""
    txn = store.transaction()
    counts = {
        "titles_raw": txn.replace("titles_raw", tables.raw_rows(title_rows, tables.TITLE_COLUMNS)),
        "credits_raw": txn.replace("credits_raw", tables.raw_rows(credit_rows, tables.CREDIT_COLUMNS)),
    }
    txn.commit()
    return counts


def build_stages(store: TableStore, run_ts: _dt.datetime) -> dict[str, int]:
    """Rebuild the three stages from the stored raw tables."""
    raw_t, raw_c = store.read("titles_raw"), store.read("credits_raw")
    txn = store.transaction()
    counts = {
        "show_details_stage": txn.replace("show_details_stage", models.show_details_stage(raw_t, run_ts)),
        "credits_stage": txn.replace("credits_stage", models.credits_stage(raw_c)),
        "scores_votes_stage": txn.replace("scores_votes_stage", models.scores_votes_stage(raw_t)),
    }
    txn.commit()
    return counts


def build_facts(store: TableStore, run_ts: _dt.datetime, only: tuple[str, ...] = FACT_TABLES,
                merge: bool = True) -> dict[str, int]:
    """Build the facts from the stored stages and merge them into their earlier versions by key.

    Rows of keys that the new build lacks stay as they were, so removed titles keep their
    last values. `merge=False` replaces the facts. All of them appear in one commit.
    """
    details, credits, scores = (store.read(n) for n in STAGE_TABLES)
    builders = {
        "popularity_fact": lambda: models.popularity_fact(details, scores, run_ts),
        "actors_dominating_fact": lambda: models.actors_dominating_fact(details, credits, run_ts),
        "content_type_share_fact": lambda: models.content_type_share_fact(details, run_ts),
    }
    txn, counts = store.transaction(), {}
    for name in FACT_TABLES:
        if name in only:
            earlier = store.read(name) if merge else None
            merged = merge_upsert(earlier, builders[name](), models.FACT_KEYS[name], unique=name in models.AGGREGATED_FACTS)
            counts[name] = txn.replace(name, merged)
    txn.commit()
    return counts
