"""Loading raw tables and the whole daily run.

The daily run writes raw, stage and fact tables in that order into a table store,
each layer reading the previous one back from storage (so the stages are computed
once and shared by the three facts). Facts are merged into their earlier versions.
Every quality rule is then evaluated over the stored tables, what breaks it is kept
in an audit table, and the report is kept beside those of earlier runs. With the gate
on, the raw and stage rules run before the facts, and a fact whose inputs fail an
error-level rule keeps its previous version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import quality
from reelflow.plans import landing, quality_runs
from reelflow.plans.context import Catalog
from reelflow.plans.report_log import ReportLog
from reelflow.plans.warehouse import (
    FACT_TABLES,
    RAW_TABLES,
    STAGE_TABLES,
    StoredModels,
    build_facts,
    build_stages,
    load_raw,
)
from reelflow.plans.sql_parts import with_latest
from reelflow.session import fresh_run_folder
from reelflow.sources import csv_files, tables
from reelflow.sources.store import TableStore

LAYERS = ("raw", "stage", "fact", "test")


def audits_of(store: TableStore) -> TableStore:
    """Where the failures found in a store's tables are kept."""
    return TableStore(store.spark, f"{store.root}/_audits")


def reports_of(store: TableStore) -> ReportLog:
    """The test reports of all runs over a store."""
    return ReportLog(store.spark, f"{store.root}/_reports")


def run_tests(store: TableStore, rules_df: DataFrame, models_: tuple[str, ...] | None = None) -> DataFrame:
    """Evaluate the rules (optionally of some models) over stored tables, and store what breaks them.

    Rules of a table that is not in the store (a fact withheld by the gate with no
    previous version) are not evaluated. The report has one row per rule, so it is
    small enough to hold on the driver.
    """
    present = [m for m in (models_ or RAW_TABLES + STAGE_TABLES + FACT_TABLES) if store.exists(m)]
    rules_df = rules_df.where((F.col("test") != "freshness") & F.col("model").isin(*present))
    failures = quality_runs.write_audits(audits_of(store), StoredModels(store), quality.read_rules(rules_df))
    report = quality_runs.with_status(rules_df, failures)
    return store.spark.createDataFrame(report.collect(), report.schema)


def build_and_test(store: TableStore, rules: DataFrame, run_ts: _dt.datetime, layers: tuple[str, ...] = LAYERS,
                   gate: bool = False, merge: bool = True, strict: bool = False) -> dict:
    """Stages, facts and tests from the stored raw tables; row counts, report and gate decisions.

    `merge=False` replaces the facts instead of merging them. `strict=True` raises
    `QualityFailure` when a rule of severity error is broken, after all is stored.
    """
    counts: dict[str, int] = {}
    facts, report, decisions = FACT_TABLES, None, None
    if "stage" in layers:
        counts.update(build_stages(store, run_ts))
    if gate and "fact" in layers:
        report = run_tests(store, rules, RAW_TABLES + STAGE_TABLES)
        decisions = quality_runs.gate_decisions(report)
        facts = tuple(r["model"] for r in decisions.collect() if r["written"])
    if "fact" in layers:
        counts.update(build_facts(store, run_ts, facts, merge))
    if "test" in layers:
        report = run_tests(store, rules) if report is None else report.unionByName(run_tests(store, rules, FACT_TABLES))
        reports_of(store).save(report, run_ts)
        if strict:
            quality_runs.raise_on_error(report)
    return {"rows": counts, "report": report, "decisions": decisions}


def run_daily(spark: SparkSession, cat: Catalog, store: TableStore, run_ts: _dt.datetime | None = None,
              layers: tuple[str, ...] = LAYERS, gate: bool = False, strict: bool = False) -> dict:
    """One daily run at `run_ts` over the latest loads; see `build_and_test` for what it returns.

    `layers` selects what runs ('raw', 'stage', 'fact', 'test'), so a single layer can
    be rebuilt alone from the stored layer below it.
    """
    loaded = {}
    if "raw" in layers:
        loaded = load_raw(
            store, tables.rows_of_load(cat.title_loads, cat.latest_time),
            tables.rows_of_load(cat.credit_loads, tables.latest_load_time(cat.credit_loads)),
        )
    result = build_and_test(store, cat.quality_rules, run_ts or cat.latest_time, layers, gate, strict=strict)
    return result | {"rows": loaded | result["rows"]}


def _run_latest(spark: SparkSession, root: str, purpose: str, **options) -> tuple[TableStore, dict]:
    """The daily run over the latest loads into a fresh store."""
    store = TableStore(spark, fresh_run_folder(spark, purpose), fresh=True)
    return store, run_daily(spark, Catalog(spark, root), store, **options)


def daily_elt_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run over the latest loads; rows written per table."""
    _, result = _run_latest(spark, root, "daily_run")
    order = RAW_TABLES + STAGE_TABLES + FACT_TABLES
    return spark.createDataFrame(
        [(name, int(result["rows"][name])) for name in order], "table_name string, rows bigint"
    )


def quality_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every rule but freshness with its failures and pass / warn / error status, from a whole daily run."""
    return _run_latest(spark, root, "suite")[1]["report"]


def store_failures(spark: SparkSession, root: str) -> DataFrame:
    """Store each failing rule's offending rows or values; how many were stored for each."""
    report = _run_latest(spark, root, "failures")[1]["report"]
    return report.where(F.col("failures") > 0).select("rule_id", F.col("failures").alias("audit_rows"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Run the day behind the gate; which facts were written, and how many rules blocked the others."""
    return _run_latest(spark, root, "gate", gate=True)[1]["decisions"]


def quality_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The test report of every load, with full builds, and its change since the load before."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "report_history"), fresh=True)
    for at in cat.load_times:
        load_raw(store, tables.rows_of_load(cat.title_loads, at), tables.rows_of_load(cat.credit_loads, at))
        build_and_test(store, cat.quality_rules, at, merge=False)
    return reports_of(store).changes()


def run_csv_batches(spark: SparkSession, folder: str, rules: DataFrame, store: TableStore) -> list[str]:
    """The daily run for each batch of CSV files under `folder`, in order; returns the batches that ran.

    `folder` holds `kind=<titles|credits>/batch_id=<id>/...`. Columns are bound by each
    file's own header, and columns beyond the known ones are kept in the raw tables.
    Rejected and empty files are listed in the table `quarantine` with the reason. Both
    raw tables are replaced together; a batch without a usable file of either kind
    changes no other table. Facts are merged by key, and each run keeps its report.
    """
    files, ran = csv_files.landed_csv_files(spark, folder), []
    for batch in sorted(r[0] for r in files.select("batch_id").distinct().collect()):
        run_ts = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
        records = landing.parsed_files(
            files.where(F.col("batch_id") == batch), keep=("arrival_id", "path", "kind", "batch_id")
        ).persist()
        try:
            columns = landing.header_names(records)
            txn = store.transaction()
            txn.append("quarantine", landing.quarantined_files(records))
            if {kind for _, kind in columns} >= {"titles", "credits"}:
                for kind, name, known in (("titles", "titles_raw", tables.TITLE_COLUMNS),
                                          ("credits", "credits_raw", tables.CREDIT_COLUMNS)):
                    found = columns[batch, kind]
                    absent = [c.upper() for c in known if c.upper() not in found]
                    txn.replace(name, landing.raw_table_from_records(
                        records.where(F.col("kind") == kind), found + absent, run_ts), tag=batch)
                ran.append(batch)
            txn.commit()
        finally:
            records.unpersist()
        if ran[-1:] == [batch]:
            build_and_test(store, rules, run_ts)
    return ran


def csv_files_to_facts(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Run every batch of CSV files under `folder` into a fresh store; the actor fact after the last."""
    store = TableStore(spark, fresh_run_folder(spark, "csv_to_facts"), fresh=True)
    run_csv_batches(spark, folder, rules, store)
    facts = store.read("actors_dominating_fact")
    if facts is None:
        return spark.createDataFrame([], "genre string, actor_name string, total_performances bigint, _updated_at timestamp_ntz")
    return facts


# ---------------------------------------------------------------------------- load mechanics

def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Append every load of both raw tables in load order; rows appended and table size after."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "bulk_load"), fresh=True)
    report = []
    for name, loads, shape in (("titles_raw", cat.title_loads, tables.raw_titles),
                               ("credits_raw", cat.credit_loads, tables.raw_credits)):
        for at in tables.load_times(loads):
            appended = store.append(name, shape(tables.rows_of_load(loads, at)), tag=at.isoformat())
            report.append((name, at, appended, store.row_count(name)))
    return spark.createDataFrame(
        report, "table_name string, _loaded_at timestamp_ntz, rows_appended bigint, rows_after bigint"
    )


def truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw titles table with each load in order, then rerun the last load."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "truncate_reload"), fresh=True)
    columns = ("_loaded_at",) + tables.TITLE_COLUMNS
    times = cat.load_times
    for at in times + times[-1:]:
        store.replace("titles_raw", tables.rows_of_load(cat.title_loads, at).select(*columns), tag=at.isoformat())
    return store.read("titles_raw")


def snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish titles and credits of each load event together; one row per published event."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "snapshot_load"), fresh=True)
    events = sorted(set(cat.load_times) & set(tables.load_times(cat.credit_loads)))
    # The batch of each load: one row per load time, so a bounded lookup.
    batch_of = {r[0]: r[1] for r in cat.title_loads.groupBy("_loaded_at").agg(F.max("load_id")).collect()}
    report = []
    for at in events:
        titles = tables.rows_of_load(cat.title_loads, at)
        credits = tables.rows_of_load(cat.credit_loads, at)
        txn = store.transaction()
        t_rows = txn.replace("titles_raw", titles, tag=at.isoformat())
        c_rows = txn.replace("credits_raw", credits, tag=at.isoformat())
        txn.commit()
        report.append((at, batch_of.get(at), t_rows, c_rows))
    return spark.createDataFrame(
        report, "_loaded_at timestamp_ntz, load_id string, titles_rows bigint, credits_rows bigint"
    )


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the title details stage from each load in order, replacing it each time."""
    cat = Catalog(spark, root)
    store = TableStore(spark, fresh_run_folder(spark, "materialize"), fresh=True)
    for at in cat.load_times:
        store.replace("show_details_stage", cat.build(at).details, tag=at.isoformat())
    return store.read("show_details_stage")


DAILY_ELT_RUN_SQL = with_latest("""
SELECT 'titles_raw' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM raw_titles
UNION ALL SELECT 'credits_raw', count(*) FROM raw_credits
UNION ALL SELECT 'show_details_stage', count(*) FROM details
UNION ALL SELECT 'credits_stage', count(*) FROM credits
UNION ALL SELECT 'scores_votes_stage', count(*) FROM scores
UNION ALL SELECT 'popularity_fact', count(*) FROM popularity
UNION ALL SELECT 'actors_dominating_fact', count(*) FROM actors
UNION ALL SELECT 'content_type_share_fact', count(*) FROM shares""")

BULK_LOAD_SQL = """
WITH loads AS (
  SELECT 'titles_raw' AS table_name, _loaded_at, CAST(count(*) AS BIGINT) AS rows_appended FROM title_loads GROUP BY 2
  UNION ALL SELECT 'credits_raw', _loaded_at, count(*) FROM credit_loads GROUP BY 2)
SELECT table_name, _loaded_at, rows_appended,
       CAST(sum(rows_appended) OVER (PARTITION BY table_name ORDER BY _loaded_at) AS BIGINT) AS rows_after
FROM loads"""

TRUNCATE_RELOAD_SQL = f"""
SELECT _loaded_at, {', '.join(tables.TITLE_COLUMNS)} FROM title_loads
WHERE _loaded_at = (SELECT max(_loaded_at) FROM title_loads)"""

SNAPSHOT_LOAD_SQL = """
WITH t AS (SELECT _loaded_at, max(load_id) AS load_id, CAST(count(*) AS BIGINT) AS n FROM title_loads GROUP BY 1),
c AS (SELECT _loaded_at, CAST(count(*) AS BIGINT) AS n FROM credit_loads GROUP BY 1)
SELECT t._loaded_at, t.load_id, t.n AS titles_rows, c.n AS credits_rows FROM t JOIN c USING (_loaded_at)"""

MATERIALIZE_TABLE_SQL = with_latest("SELECT * FROM details")


def gated_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run with the quality gate on: which tables were written, with their rows.

    Raw and stage rules run before the facts; a fact whose raw or stage inputs fail an
    error-level rule is withheld and keeps its previous version (here: none), so its
    `written` is false and `rows` NULL.
    """
    rows = _run_latest(spark, root, "gated_run", gate=True)[1]["rows"]
    order = RAW_TABLES + STAGE_TABLES + FACT_TABLES
    return spark.createDataFrame(
        [(name, name in rows, rows.get(name)) for name in order],
        "table_name string, written boolean, rows bigint",
    )
