"""Declarative data-quality rules evaluated as a few aggregations per table.

Rules are configuration (a few dozen rows), so they are read onto the driver; the
data they check never is. For each checked table:

* every `not_null` and `accepted_range` rule becomes one `count_if` in a single
  global aggregation (one pass, no shuffle beyond the final merge);
* every `unique` and `accepted_values` rule contributes (rule_id, value) pairs to one
  stacked column, grouped once by (rule_id, value) with map-side partial counts, so a
  table is shuffled once however many such rules it has, and a value held by a third
  of the rows is pre-counted before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_TESTS = ("not_null", "accepted_range")
VALUE_TESTS = ("unique", "accepted_values")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    test: str
    severity: str
    accepted: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool | None = None
    warn_after_hours: int | None = None
    error_after_hours: int | None = None


def read_rules(rules: DataFrame) -> list[Rule]:
    """The rule table as `Rule` objects, ordered by id."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        d = r.asDict()
        acc = d.get("accepted")
        out.append(Rule(
            rule_id=int(d["rule_id"]), model=d["model"], column_name=d["column_name"],
            test=d["test"], severity=d["severity"],
            accepted=tuple(acc) if acc is not None else None,
            min_value=d.get("min_value"), max_value=d.get("max_value"), inclusive=d.get("inclusive"),
            warn_after_hours=d.get("warn_after_hours"), error_after_hours=d.get("error_after_hours"),
        ))
    return out


def failing_row_condition(rule: Rule) -> Column:
    """True for a row that breaks a `not_null` or `accepted_range` rule."""
    c = F.col(rule.column_name)
    if rule.test == "not_null":
        return c.isNull()
    if rule.test == "accepted_range":
        inclusive = rule.inclusive is None or bool(rule.inclusive)
        below = above = F.lit(False)
        if rule.min_value is not None:
            below = c < F.lit(rule.min_value) if inclusive else c <= F.lit(rule.min_value)
        if rule.max_value is not None:
            above = c > F.lit(rule.max_value) if inclusive else c >= F.lit(rule.max_value)
        return F.coalesce(below | above, F.lit(False))
    raise ValueError(f"rule {rule.rule_id}: {rule.test} is not a row test")


def failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows of `df` that break a row rule, with all their columns."""
    return df.where(failing_row_condition(rule))


def tagged_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows of `df` once for each row rule they break: `rule_id`, then all their columns, in one pass."""
    broken = [F.when(failing_row_condition(r), F.lit(r.rule_id).cast("long")) for r in rules if r.test in ROW_TESTS]
    return df.select(F.explode(F.filter(F.array(*broken), lambda x: x.isNotNull())).alias("rule_id"), "*")


def row_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_id, failing_rows) for the row rules of one table, in a single pass."""
    rules = [r for r in rules if r.test in ROW_TESTS]
    if not rules:
        return df.sparkSession.createDataFrame([], "rule_id bigint, failing_rows bigint")
    counts = df.agg(*[F.count_if(failing_row_condition(r)).alias(f"r{r.rule_id}") for r in rules])
    pairs = F.array(*[
        F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.col(f"r{r.rule_id}").alias("failing_rows"))
        for r in rules
    ])
    return counts.select(F.inline(pairs))


def value_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_id, value, occurrences) of failing values for the value rules of one table.

    `unique`: non-NULL values seen on more than one row. `accepted_values`: non-NULL
    values outside the accepted list, compared exactly.
    """
    rules = [r for r in rules if r.test in VALUE_TESTS]
    if not rules:
        return df.sparkSession.createDataFrame([], "rule_id bigint, value string, occurrences bigint")
    candidates = []
    for r in rules:
        c = F.col(r.column_name)
        keep = c.isNotNull()
        if r.test == "accepted_values":
            keep = keep & ~c.isin(list(r.accepted or ()))
        candidates.append(
            F.when(keep, F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), c.cast("string").alias("value")))
        )
    unique_ids = [r.rule_id for r in rules if r.test == "unique"]
    stacked = df.select(F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("v"))
    counted = stacked.groupBy("v.rule_id", "v.value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(~F.col("rule_id").isin(unique_ids) | (F.col("occurrences") > 1))


def freshness_status(max_loaded_at: Column, run_ts: _dt.datetime | Column, warn_hours: int,
                     error_hours: int) -> tuple[Column, Column]:
    """(age_seconds, status) for a table's newest load time; no rows at all is an error."""
    now = run_ts if isinstance(run_ts, Column) else F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", max_loaded_at, now)
    status = (
        F.when(max_loaded_at.isNull(), "error")
        .when(age <= warn_hours * 3600, "pass")
        .when(age <= error_hours * 3600, "warn")
        .otherwise("error")
    )
    return age, status
