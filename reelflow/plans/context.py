"""The tables of one catalogue folder and the full builds derived from them.

`Catalog` reads the raw load tables lazily and builds each stage and fact for a
chosen load at most once per instance. The Parquet scans stay lazy, so each query
that uses a `Catalog` still gets one optimised plan from scan to result.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelflow.plans import models
from reelflow.sources import tables


class LoadBuild:
    """Raw snapshot, stages and facts built from the loads stamped `at`, run at `run_ts`."""

    def __init__(self, title_loads: DataFrame, credit_loads: DataFrame,
                 at: _dt.datetime | None, run_ts: _dt.datetime | None = None,
                 credits_at: _dt.datetime | None = None):
        self.at = at
        self.credits_at = credits_at if credits_at is not None else at
        self.run_ts = run_ts if run_ts is not None else at
        self._title_loads = title_loads
        self._credit_loads = credit_loads

    @cached_property
    def raw_titles(self) -> DataFrame:
        return tables.raw_titles(tables.rows_of_load(self._title_loads, self.at))

    @cached_property
    def raw_credits(self) -> DataFrame:
        return tables.raw_credits(tables.rows_of_load(self._credit_loads, self.credits_at))

    @cached_property
    def details(self) -> DataFrame:
        return models.show_details_stage(self.raw_titles, self.run_ts)

    @cached_property
    def credits(self) -> DataFrame:
        return models.credits_stage(self.raw_credits)

    @cached_property
    def scores(self) -> DataFrame:
        return models.scores_votes_stage(self.raw_titles)

    @cached_property
    def popularity(self) -> DataFrame:
        return models.popularity_fact(self.details, self.scores, self.run_ts)

    @cached_property
    def actors(self) -> DataFrame:
        return models.actors_dominating_fact(self.details, self.credits, self.run_ts)

    @cached_property
    def shares(self) -> DataFrame:
        return models.content_type_share_fact(self.details, self.run_ts)

    def model(self, name: str) -> DataFrame:
        """A layer by its table name (raw, stage or fact)."""
        return {
            "titles_raw": lambda: self.raw_titles,
            "credits_raw": lambda: self.raw_credits,
            "show_details_stage": lambda: self.details,
            "credits_stage": lambda: self.credits,
            "scores_votes_stage": lambda: self.scores,
            "popularity_fact": lambda: self.popularity,
            "actors_dominating_fact": lambda: self.actors,
            "content_type_share_fact": lambda: self.shares,
        }[name]()


class Catalog:
    """The load tables of one folder: `title_loads`, `credit_loads`, `landed_files`, `quality_rules`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return tables.read_parquet_table(self.spark, self.root, name)

    @cached_property
    def title_loads(self) -> DataFrame:
        return self.table("title_loads")

    @cached_property
    def credit_loads(self) -> DataFrame:
        return self.table("credit_loads")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def quality_rules(self) -> DataFrame:
        return self.table("quality_rules")

    @cached_property
    def load_times(self) -> list[_dt.datetime]:
        return tables.load_times(self.title_loads)

    @cached_property
    def latest_time(self) -> _dt.datetime | None:
        return self.load_times[-1] if self.load_times else None

    @cached_property
    def previous_time(self) -> _dt.datetime | None:
        return self.load_times[-2] if len(self.load_times) >= 2 else None

    def build(self, at: _dt.datetime | None, run_ts: _dt.datetime | None = None) -> LoadBuild:
        return LoadBuild(self.title_loads, self.credit_loads, at, run_ts)

    @cached_property
    def latest(self) -> LoadBuild:
        """Full builds from each table's own latest load, run at the latest title load time."""
        return LoadBuild(
            self.title_loads, self.credit_loads, self.latest_time,
            credits_at=tables.latest_load_time(self.credit_loads),
        )

    @cached_property
    def previous(self) -> LoadBuild:
        return self.build(self.previous_time)

    @cached_property
    def raw_credits_latest(self) -> DataFrame:
        """Raw credits of the credit table's own latest load."""
        return tables.raw_credits_snapshot(self.credit_loads)
