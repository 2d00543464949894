"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach. The
cluster names one in `spark.checkpoint.dir`; it is read from the session and never
replaced. Only a local session without that setting (a laptop, a test) gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so load stamps mean the same everywhere,
# AQE so shuffle sizes, skewed partitions and broadcast choices follow the data
# actually seen at run time.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "reelflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder (from `spark.checkpoint.dir`).

    A local session without the setting gets a fresh temporary folder, registered
    as its checkpoint folder; any other session without it is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="reelflow-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/reelflow-runs/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files from the executors' disks as they end.

    Otherwise the files stay until the driver happens to collect its garbage, so those of
    all steps of a long job can lie on disk at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to the cluster's shared folder and read back.

    Lineage ends at the files, which every executor can reach, and the planner knows
    their size, so later joins broadcast the table only when it is measured small. The
    shuffles behind `df` leave the disks once it is written.
    """
    spark = df.sparkSession
    path = fresh_run_folder(spark, purpose)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of `df` in the shared checkpoint folder, computed once.

    The rows are held in memory while the checkpoint is written, so the plan runs a
    single time; afterwards only the checkpoint files back the result, and a lost
    executor re-reads them instead of recomputing the lineage.
    """
    shared_root(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
