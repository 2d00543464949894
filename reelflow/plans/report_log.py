"""The test reports of all runs in one table, a partition for each run.

Writing a run's report replaces that run's partition and no other, so a repeated run
corrects its own report and leaves the history alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

COLUMNS = "rule_id bigint, model string, column_name string, test string, severity string, failures bigint, status string"


class ReportLog:
    """Reports by run time under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def save(self, report: DataFrame, run_ts: _dt.datetime) -> None:
        """Make `report` the report of the run at `run_ts`."""
        (
            report.withColumn("run", F.lit(run_ts.isoformat(sep=" "))).coalesce(1).write.partitionBy("run")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.folder)
        )

    def read(self) -> DataFrame:
        """All reports with their run time as `_loaded_at`; no rows before the first is saved."""
        schema = f"{COLUMNS}, run string"
        try:
            saved = self.spark.read.schema(schema).parquet(self.folder)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            saved = self.spark.createDataFrame([], schema)
        return saved.withColumn("run", F.col("run").cast("timestamp_ntz")).withColumnRenamed("run", "_loaded_at")

    def changes(self) -> DataFrame:
        """Every run's failures and status by rule, and by how much the failures rose since the run before.

        Runs are few, so the rows of a rule are few as well, whatever the size of the tables tested.
        """
        before = F.lag("failures").over(W.partitionBy("rule_id").orderBy("_loaded_at"))
        return self.read().select(
            "_loaded_at", "rule_id", "failures", "status", (F.col("failures") - before).alias("change")
        )
