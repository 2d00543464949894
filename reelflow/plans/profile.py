"""What each column of the feed held in each load: gaps, variety, the commonest value and what is new.

A profile shows changes that no declared rule covers: a column that empties, a default value
that spreads, a spelling the feed never used before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelflow.functions.columns import missing_to_null
from reelflow.plans.context import Catalog
from reelflow.plans.sql_parts import nullify
from reelflow.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS

STAMPS = ("load_id", "_loaded_at")


def profile_loads(loads: DataFrame) -> DataFrame:
    """(_loaded_at, column_name, missing_rows, distinct_values, top_value, top_rows, new_values) of each load and column.

    Rows are counted by value before anything else, so a value on every row costs no more than
    a rare one, and no load or column gathers in one task.
    """
    columns = [c for c in loads.columns if c not in STAMPS]
    # One row per load, with the load before it.
    order = loads.select("_loaded_at").distinct().where("_loaded_at IS NOT NULL").select(
        "_loaded_at", F.lag("_loaded_at").over(W.orderBy("_loaded_at")).alias("before")
    )
    cells = loads.select("_loaded_at", *(missing_to_null(F.col(c).cast("string")).alias(c) for c in columns))
    counted = (
        cells.unpivot("_loaded_at", columns, "column_name", "value").groupBy("_loaded_at", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(order), "_loaded_at")
    )
    present = F.col("value").isNotNull()
    # Gaps are one value on many rows, but after counting they are a single row per load and column.
    seen = F.lag("_loaded_at").over(W.partitionBy("column_name", "value").orderBy("_loaded_at"))
    new = present & F.col("before").isNotNull() & ~F.col("seen").eqNullSafe(F.col("before"))
    top = F.min(F.when(present, F.struct((-F.col("rows")).alias("less"), "value")))
    return (
        counted.withColumn("seen", seen).groupBy("_loaded_at", "column_name")
        .agg(
            F.sum(F.when(present, 0).otherwise(F.col("rows"))).alias("missing_rows"), F.count("value").alias("distinct_values"),
            top.alias("top"), F.count_if(new).alias("news"), F.first("before").alias("before"),
        )
        .select(
            "_loaded_at", "column_name", "missing_rows", "distinct_values", F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_rows"),
            F.when(F.col("before").isNotNull(), F.col("news")).alias("new_values"),
        )
    )


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every column of every title and credit load."""
    cat = Catalog(spark, root)
    parts = {"title_loads": cat.title_loads, "credit_loads": cat.credit_loads}
    profiles = [profile_loads(df).select(F.lit(name).alias("table_name"), "*") for name, df in parts.items()]
    return reduce(DataFrame.unionByName, profiles)


def _cells_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, _loaded_at, '{c}' AS column_name, {nullify(c)} AS value FROM {table}" for c in columns
    )


FEED_PROFILE_SQL = f"""
WITH cells AS ({_cells_sql("title_loads", TITLE_COLUMNS)} UNION ALL {_cells_sql("credit_loads", CREDIT_COLUMNS)}),
loads AS (SELECT table_name, _loaded_at, lag(_loaded_at) OVER (PARTITION BY table_name ORDER BY _loaded_at) AS before
          FROM (SELECT DISTINCT table_name, _loaded_at FROM cells)),
held AS (SELECT table_name, _loaded_at, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY table_name, _loaded_at, column_name ORDER BY n DESC, value) = 1),
fresh AS (SELECT h.table_name, h._loaded_at, h.column_name, count(*) AS n
          FROM held h JOIN loads l USING (table_name, _loaded_at)
          WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.table_name = h.table_name AND o.column_name = h.column_name
                            AND o.value = h.value AND o._loaded_at = l.before) GROUP BY ALL)
SELECT c.table_name, c._loaded_at, c.column_name, CAST(count(*) - count(c.value) AS BIGINT) AS missing_rows,
       CAST(count(DISTINCT c.value) AS BIGINT) AS distinct_values, any_value(b.value) AS top_value,
       CAST(coalesce(any_value(b.n), 0) AS BIGINT) AS top_rows,
       CAST(CASE WHEN any_value(l.before) IS NOT NULL THEN coalesce(any_value(f.n), 0) END AS BIGINT) AS new_values
FROM cells c JOIN loads l USING (table_name, _loaded_at)
LEFT JOIN best b USING (table_name, _loaded_at, column_name) LEFT JOIN fresh f USING (table_name, _loaded_at, column_name)
GROUP BY c.table_name, c._loaded_at, c.column_name"""
