"""Quality-rule jobs: single checks, the full suite, audit tables, freshness and the gate.

Each rule names a model (a raw, stage or fact table) and a column. The models are
the full builds of the latest loads; rules of one model are evaluated together (see
`reelflow.operators.quality`).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import quality
from reelflow.plans.context import Catalog, LoadBuild
from reelflow.plans.sql_parts import with_latest
from reelflow.session import fresh_run_folder
from reelflow.sources.store import TableStore

# Raw and stage tables each fact is built from; an error on any of them withholds it.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "popularity_fact": ("titles_raw", "show_details_stage", "scores_votes_stage"),
    "actors_dominating_fact": ("titles_raw", "credits_raw", "show_details_stage", "credits_stage"),
    "content_type_share_fact": ("titles_raw", "show_details_stage"),
}

# The time the freshness of the raw tables is judged at, by default.
FRESHNESS_RUN_TS = _dt.datetime(2026, 3, 5, 4, 0, 0)


def _by_model(rules: list[quality.Rule]) -> dict[str, list[quality.Rule]]:
    out: dict[str, list[quality.Rule]] = {}
    for r in rules:
        out.setdefault(r.model, []).append(r)
    return out


def evaluate(build: LoadBuild, rules: list[quality.Rule]) -> tuple[DataFrame, DataFrame]:
    """(row rule counts, failing value counts) for all rules over the models of `build`.

    `build` is anything with a `model(name) -> DataFrame` method: full builds of a load
    (`LoadBuild`) or the tables of a store.
    """
    spark = SparkSession.getActiveSession()
    rows, values = [], []
    for model, model_rules in _by_model(rules).items():
        df = build.model(model)
        if any(r.test in quality.ROW_TESTS for r in model_rules):
            rows.append(quality.row_rule_counts(df, model_rules))
        if any(r.test in quality.VALUE_TESTS for r in model_rules):
            values.append(quality.value_rule_counts(df, model_rules))
    empty_rows = spark.createDataFrame([], "rule_id bigint, failing_rows bigint")
    empty_values = spark.createDataFrame([], "rule_id bigint, value string, occurrences bigint")
    return (
        reduce(DataFrame.unionByName, rows, empty_rows),
        reduce(DataFrame.unionByName, values, empty_values),
    )


def suite_report(rules_df: DataFrame, build: LoadBuild) -> DataFrame:
    """One row per non-freshness rule: failures and pass / warn / error."""
    rules_df = rules_df.where(F.col("test") != "freshness")
    rules = quality.read_rules(rules_df)
    row_counts, value_counts = evaluate(build, rules)
    distinct_values = value_counts.groupBy("rule_id").agg(F.count(F.lit(1)).alias("bad_values"))
    report = (
        rules_df.select("rule_id", "model", "column_name", "test", "severity")
        .join(row_counts, "rule_id", "left")
        .join(distinct_values, "rule_id", "left")
        .select(
            "rule_id", "model", "column_name", "test", "severity",
            F.coalesce("failing_rows", "bad_values", F.lit(0)).cast("long").alias("failures"),
        )
    )
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    )


def _rule_subset(cat: Catalog, test: str) -> tuple[DataFrame, list[quality.Rule]]:
    rules_df = cat.quality_rules.where(F.col("test") == test)
    return rules_df, quality.read_rules(rules_df)


def _row_check(spark: SparkSession, root: str, test: str) -> DataFrame:
    cat = Catalog(spark, root)
    rules_df, rules = _rule_subset(cat, test)
    counts, _ = evaluate(cat.latest, rules)
    return rules_df.select("rule_id", "model", "column_name").join(counts, "rule_id", "left").select(
        "rule_id", "model", "column_name", F.coalesce("failing_rows", F.lit(0)).alias("failing_rows")
    )


def _value_check(spark: SparkSession, root: str, test: str) -> DataFrame:
    cat = Catalog(spark, root)
    _, rules = _rule_subset(cat, test)
    _, values = evaluate(cat.latest, rules)
    return values.select("rule_id", "value", "occurrences")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each not-null rule (passing rules report 0)."""
    return _row_check(spark, root, "not_null")


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside each declared range (NULL values and NULL bounds pass)."""
    return _row_check(spark, root, "accepted_range")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values seen more than once in columns declared unique, with their counts."""
    return _value_check(spark, root, "unique")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's accepted set, with their counts."""
    return _value_check(spark, root, "accepted_values")


def suite_totals(report: DataFrame) -> dict[str, int]:
    """Counts of pass, warn and error in a suite report (a handful of rows)."""
    totals = {"pass": 0, "warn": 0, "error": 0}
    for r in report.groupBy("status").count().collect():
        totals[r["status"]] = int(r["count"])
    return totals


class QualityFailure(RuntimeError):
    """Raised when a suite has at least one rule with status 'error'."""


def raise_on_error(report: DataFrame) -> dict[str, int]:
    """Return suite totals, or raise `QualityFailure` when any rule errored."""
    totals = suite_totals(report)
    if totals["error"]:
        raise QualityFailure(f"{totals['error']} quality rule(s) failed with severity error: {totals}")
    return totals


def audit_name(rule: quality.Rule) -> str:
    """The stored table that holds the failures of `rule`, in its own partition `rule_id`."""
    return f"{rule.model}_failing_{'rows' if rule.test in quality.ROW_TESTS else 'values'}"


def audit_table(audits: TableStore, rule: quality.Rule) -> DataFrame:
    """What breaks `rule`: rows of its model with all columns, or values with their counts."""
    return audits.read(audit_name(rule)).where(F.col("rule_id") == rule.rule_id).drop("rule_id")


def write_audits(audits: TableStore, build: LoadBuild, rules: list[quality.Rule]) -> DataFrame:
    """Store what breaks each rule, and return (rule_id, audit_rows) of the rules with failures.

    Each model is read once for its row rules and once for its value rules, however many
    there are; the writer deals the failures out to a partition for each rule. Earlier
    failures of these models are replaced, so a rule that passes leaves none.
    """
    txn, names = audits.transaction(), []
    for model, some in _by_model(rules).items():
        for tests, find in ((quality.ROW_TESTS, quality.tagged_failures), (quality.VALUE_TESTS, quality.value_rule_counts)):
            chosen = [r for r in some if r.test in tests]
            if chosen:
                names.append(audit_name(chosen[0]))
                txn.replace(names[-1], find(build.model(model), chosen), partition_by=["rule_id"])
    txn.commit()
    empty = audits.spark.createDataFrame([], "rule_id bigint")
    stored = reduce(DataFrame.unionByName, (audits.read(n).select("rule_id") for n in names), empty)
    return stored.groupBy("rule_id").agg(F.count(F.lit(1)).alias("audit_rows"))


def with_status(rules_df: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per rule, from (rule_id, audit_rows) of those with failures."""
    return rules_df.join(failures, "rule_id", "left").select(
        "rule_id", "model", "column_name", "test", "severity",
        F.coalesce("audit_rows", F.lit(0)).cast("long").alias("failures"),
        F.when(F.col("audit_rows") > 0, F.col("severity")).otherwise("pass").alias("status"),
    )


def freshness_report(rules_df: DataFrame, sources: dict[str, DataFrame], run_ts: _dt.datetime) -> DataFrame:
    """One row per freshness rule: newest load time, its age at `run_ts` and the status."""
    rules = [r for r in quality.read_rules(rules_df.where(F.col("test") == "freshness"))]
    parts = []
    for r in rules:
        newest = sources[r.model].agg(F.max(r.column_name).alias("max_loaded_at"))
        age, status = quality.freshness_status(
            F.col("max_loaded_at"), run_ts, int(r.warn_after_hours), int(r.error_after_hours)
        )
        parts.append(newest.select(
            F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.model).alias("model"),
            "max_loaded_at", age.alias("age_seconds"), status.alias("status"),
        ))
    spark = rules_df.sparkSession
    empty = spark.createDataFrame(
        [], "rule_id bigint, model string, max_loaded_at timestamp_ntz, age_seconds bigint, status string"
    )
    return reduce(DataFrame.unionByName, parts, empty)


def source_freshness(spark: SparkSession, root: str, run_ts: _dt.datetime = FRESHNESS_RUN_TS) -> DataFrame:
    """Age of the newest loaded row of each raw table against its warn and error limits."""
    cat = Catalog(spark, root)
    sources = {"titles_raw": cat.title_loads, "credits_raw": cat.credit_loads}
    return freshness_report(cat.quality_rules, sources, run_ts)


def gate_decisions(report: DataFrame) -> DataFrame:
    """Per fact: error-level rules failing on its raw and stage inputs, and whether it may be written."""
    spark = report.sparkSession
    upstream = spark.createDataFrame(
        [(fact, model) for fact, models in UPSTREAM.items() for model in models],
        "fact string, model string",
    )
    errors = report.where(F.col("status") == "error").select("model")
    return (
        upstream.join(errors, "model", "left_outer")
        .groupBy("fact")
        .agg(F.count(errors["model"]).alias("blocking_rules"))
        .select(F.col("fact").alias("model"), "blocking_rules", (F.col("blocking_rules") == 0).alias("written"))
    )


CHECK_NOT_NULL_SQL = with_latest("""
SELECT rule_id, model, column_name, CAST(CASE model || '.' || column_name
  WHEN 'titles_raw.id' THEN (SELECT count(*) FROM raw_titles WHERE id IS NULL)
  WHEN 'titles_raw.title' THEN (SELECT count(*) FROM raw_titles WHERE title IS NULL)
  WHEN 'titles_raw.type' THEN (SELECT count(*) FROM raw_titles WHERE type IS NULL)
  WHEN 'titles_raw.release_year' THEN (SELECT count(*) FROM raw_titles WHERE release_year IS NULL)
  WHEN 'credits_raw.id' THEN (SELECT count(*) FROM raw_credits WHERE id IS NULL)
  WHEN 'credits_raw.name' THEN (SELECT count(*) FROM raw_credits WHERE name IS NULL)
  WHEN 'credits_raw.role' THEN (SELECT count(*) FROM raw_credits WHERE role IS NULL)
  WHEN 'show_details_stage.id' THEN (SELECT count(*) FROM details WHERE id IS NULL)
  WHEN 'show_details_stage.type' THEN (SELECT count(*) FROM details WHERE type IS NULL)
  WHEN 'show_details_stage.release_year' THEN (SELECT count(*) FROM details WHERE release_year IS NULL)
  WHEN 'show_details_stage.title' THEN (SELECT count(*) FROM details WHERE title IS NULL)
  WHEN 'credits_stage.id' THEN (SELECT count(*) FROM credits WHERE id IS NULL)
  WHEN 'credits_stage.name' THEN (SELECT count(*) FROM credits WHERE name IS NULL)
  WHEN 'credits_stage.role' THEN (SELECT count(*) FROM credits WHERE role IS NULL)
  WHEN 'scores_votes_stage.id' THEN (SELECT count(*) FROM scores WHERE id IS NULL)
  WHEN 'popularity_fact.id' THEN (SELECT count(*) FROM popularity WHERE id IS NULL)
  WHEN 'popularity_fact.title' THEN (SELECT count(*) FROM popularity WHERE title IS NULL)
  WHEN 'popularity_fact.type' THEN (SELECT count(*) FROM popularity WHERE type IS NULL)
  WHEN 'actors_dominating_fact.genre' THEN (SELECT count(*) FROM actors WHERE genre IS NULL)
  WHEN 'actors_dominating_fact.actor_name' THEN (SELECT count(*) FROM actors WHERE actor_name IS NULL)
  WHEN 'actors_dominating_fact.total_performances' THEN (SELECT count(*) FROM actors WHERE total_performances IS NULL)
  WHEN 'content_type_share_fact.genre' THEN (SELECT count(*) FROM shares WHERE genre IS NULL)
  WHEN 'content_type_share_fact.total_content' THEN (SELECT count(*) FROM shares WHERE total_content IS NULL)
  END AS BIGINT) AS failing_rows
FROM quality_rules WHERE test = 'not_null'""")

CHECK_ACCEPTED_RANGE_SQL = with_latest("""
SELECT rule_id, model, column_name, CAST(CASE model || '.' || column_name
  WHEN 'show_details_stage.release_year' THEN (SELECT count(*) FROM details WHERE release_year < 1900 OR release_year > 2030)
  WHEN 'popularity_fact.imdb_score' THEN (SELECT count(*) FROM popularity WHERE imdb_score < 0 OR imdb_score > 10)
  WHEN 'popularity_fact.tmdb_score' THEN (SELECT count(*) FROM popularity WHERE tmdb_score < 0 OR tmdb_score > 10)
  WHEN 'actors_dominating_fact.total_performances' THEN (SELECT count(*) FROM actors WHERE total_performances < 1)
  WHEN 'content_type_share_fact.movie_pct' THEN (SELECT count(*) FROM shares WHERE movie_pct < 0 OR movie_pct > 100)
  WHEN 'content_type_share_fact.show_pct' THEN (SELECT count(*) FROM shares WHERE show_pct < 0 OR show_pct > 100)
  WHEN 'content_type_share_fact.total_content' THEN (SELECT count(*) FROM shares WHERE total_content < 1)
  END AS BIGINT) AS failing_rows
FROM quality_rules WHERE test = 'accepted_range'""")

CHECK_UNIQUE_SQL = with_latest("""
SELECT 5 AS rule_id, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_titles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 15, id, count(*) FROM details WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 23, id, count(*) FROM scores WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 27, id, count(*) FROM popularity WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 37, genre, count(*) FROM shares WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) > 1""")

CHECK_ACCEPTED_VALUES_SQL = with_latest("""
SELECT 6 AS rule_id, type AS value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_titles WHERE type NOT IN ('MOVIE', 'SHOW') GROUP BY type
UNION ALL SELECT 10, role, count(*) FROM raw_credits WHERE role NOT IN ('ACTOR', 'DIRECTOR') GROUP BY role
UNION ALL SELECT 16, type, count(*) FROM details WHERE type NOT IN ('MOVIE', 'SHOW') GROUP BY type
UNION ALL SELECT 21, role, count(*) FROM credits WHERE role NOT IN ('ACTOR', 'DIRECTOR') GROUP BY role
UNION ALL SELECT 28, type, count(*) FROM popularity WHERE type NOT IN ('MOVIE', 'SHOW') GROUP BY type""")

SOURCE_FRESHNESS_SQL = """
WITH newest AS (SELECT 'titles_raw' AS model, max(_loaded_at) AS m FROM title_loads
                UNION ALL SELECT 'credits_raw', max(_loaded_at) FROM credit_loads)
SELECT r.rule_id, r.model, n.m AS max_loaded_at,
       CAST(date_diff('second', n.m, TIMESTAMP '2026-03-05 04:00:00') AS BIGINT) AS age_seconds,
       CASE WHEN n.m IS NULL THEN 'error'
            WHEN date_diff('second', n.m, TIMESTAMP '2026-03-05 04:00:00') <= r.warn_after_hours * 3600 THEN 'pass'
            WHEN date_diff('second', n.m, TIMESTAMP '2026-03-05 04:00:00') <= r.error_after_hours * 3600 THEN 'warn'
            ELSE 'error' END AS status
FROM quality_rules r JOIN newest n ON r.model = n.model WHERE r.test = 'freshness'"""


def _inner(sql: str) -> str:
    return f"({sql.strip()})"


QUALITY_CHECK_SUITE_SQL = f"""
SELECT r.rule_id, r.model, r.column_name, r.test, r.severity, f.failures,
       CASE WHEN f.failures = 0 THEN 'pass' ELSE r.severity END AS status
FROM quality_rules r JOIN (
  SELECT rule_id, CAST(failing_rows AS BIGINT) AS failures FROM {_inner(CHECK_NOT_NULL_SQL)}
  UNION ALL SELECT rule_id, failing_rows FROM {_inner(CHECK_ACCEPTED_RANGE_SQL)}
  UNION ALL
  SELECT q.rule_id, CAST(count(v.rule_id) AS BIGINT)
  FROM quality_rules q LEFT JOIN (
    SELECT rule_id FROM {_inner(CHECK_UNIQUE_SQL)}
    UNION ALL SELECT rule_id FROM {_inner(CHECK_ACCEPTED_VALUES_SQL)}) v ON q.rule_id = v.rule_id
  WHERE q.test IN ('unique', 'accepted_values') GROUP BY q.rule_id
) f ON r.rule_id = f.rule_id
WHERE r.test <> 'freshness'"""

QUALITY_GATE_SQL = f"""
WITH suite AS {_inner(QUALITY_CHECK_SUITE_SQL)},
upstream(model, source) AS (VALUES
  ('popularity_fact', 'titles_raw'), ('popularity_fact', 'show_details_stage'),
  ('popularity_fact', 'scores_votes_stage'),
  ('actors_dominating_fact', 'titles_raw'), ('actors_dominating_fact', 'credits_raw'),
  ('actors_dominating_fact', 'show_details_stage'), ('actors_dominating_fact', 'credits_stage'),
  ('content_type_share_fact', 'titles_raw'), ('content_type_share_fact', 'show_details_stage'))
SELECT u.model, CAST(count(s.rule_id) AS BIGINT) AS blocking_rules, count(s.rule_id) = 0 AS written
FROM upstream u LEFT JOIN suite s ON s.model = u.source AND s.status = 'error'
GROUP BY u.model"""
