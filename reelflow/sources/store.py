"""A folder of Parquet tables with atomic, multi-table commits.

Parquet has no row-level writes, so every table write lands in a fresh folder and
only becomes visible when a commit record naming it is appended to the store's
commit log (`<root>/_log`). A commit is one small Parquet file holding one row per
table it publishes, so several tables become visible together or not at all.
Readers resolve each table from the committed records only: a failed or unfinished
write is never seen and the previous contents stay readable. All I/O goes through
`DataFrameReader` / `DataFrameWriter`, so the store works on any file system the
cluster mounts.

Two kinds of write:

* replace: the new folder becomes the whole table;
* append: the new folder is added to the parts committed since the last replace.

One writer per store is assumed, as with one scheduled daily run.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("txn", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("schema_json", T.StringType(), True),
    ]
)


@dataclass
class PendingWrite:
    """Data written to its own folder but not yet visible."""

    table_name: str
    version: int
    path: str
    mode: str
    rows: int
    tag: str | None
    schema_json: str | None = None


class Transaction:
    """Collects writes; `commit()` publishes all of them with one log record."""

    def __init__(self, store: TableStore):
        self.store = store
        self.pending: list[PendingWrite] = []

    def replace(self, name: str, df: DataFrame, tag: str | None = None,
                partition_by: list[str] | None = None) -> int:
        return self._add(name, df, "replace", tag, partition_by)

    def append(self, name: str, df: DataFrame, tag: str | None = None,
               partition_by: list[str] | None = None) -> int:
        return self._add(name, df, "append", tag, partition_by)

    def _add(self, name, df, mode, tag, partition_by) -> int:
        already = sum(1 for p in self.pending if p.table_name == name)
        version = (self.store.latest_version(name) or 0) + 1 + already
        pending = self.store._write_data(name, version, df, mode, tag, partition_by)
        self.pending.append(pending)
        return pending.rows

    def commit(self) -> None:
        if self.pending:
            self.store._commit(self.pending)
        self.pending = []


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """`fresh=True` declares `root` a new, empty folder, so the log needs no reading."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Row] | None = [] if fresh else None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _records(self) -> list[Row]:
        if self._log is None:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                log = []
            self._log = sorted(log, key=lambda r: (r["committed_at"], r["version"]))
        return self._log

    def refresh(self) -> None:
        """Forget cached commit records (another job may have committed since)."""
        self._log = None

    def _commit_rows(self, name: str) -> list[Row]:
        return [r for r in self._records() if r["table_name"] == name]

    def exists(self, name: str) -> bool:
        return bool(self._commit_rows(name))

    def latest_version(self, name: str) -> int | None:
        rows = self._commit_rows(name)
        return max(r["version"] for r in rows) if rows else None

    def _visible(self, name: str) -> list[Row]:
        rows = sorted(self._commit_rows(name), key=lambda r: r["version"])
        if not rows:
            return []
        start = max((i for i, r in enumerate(rows) if r["mode"] == "replace"), default=0)
        return rows[start:]

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The committed contents of a table, or None when it was never committed."""
        visible = self._visible(name)
        if not visible:
            return None
        reader = self.spark.read
        if schema is None and visible[-1]["schema_json"]:
            # The schema written last; an empty write leaves no file to infer it from.
            schema = T.StructType.fromJson(json.loads(visible[-1]["schema_json"]))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[r["path"] for r in visible])

    def row_count(self, name: str) -> int:
        """Rows visible now, from commit records alone (no data scan)."""
        return int(sum(r["rows"] or 0 for r in self._visible(name)))

    def tags(self, name: str) -> list[str | None]:
        """Tags of a table's commits in version order."""
        return [r["tag"] for r in sorted(self._commit_rows(name), key=lambda r: r["version"])]

    def transaction(self) -> Transaction:
        return Transaction(self)

    def replace(self, name: str, df: DataFrame, tag: str | None = None,
                partition_by: list[str] | None = None) -> int:
        """Make `df` the whole contents of the table; returns the rows written."""
        txn = self.transaction()
        rows = txn.replace(name, df, tag, partition_by)
        txn.commit()
        return rows

    def append(self, name: str, df: DataFrame, tag: str | None = None,
               partition_by: list[str] | None = None) -> int:
        """Add `df` to the table, creating it on first use; returns the rows written."""
        txn = self.transaction()
        rows = txn.append(name, df, tag, partition_by)
        txn.commit()
        return rows

    def _write_data(self, name: str, version: int, df: DataFrame, mode: str, tag: str | None,
                    partition_by: list[str] | None) -> PendingWrite:
        path = f"{self.table_path(name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return PendingWrite(name, version, path, mode, int(obs.get["rows"]), tag, df.schema.json())

    def _commit(self, pending: list[PendingWrite]) -> None:
        txn = uuid.uuid4().hex
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
        rows = [(txn, p.table_name, p.version, p.path, p.mode, p.rows, now, p.tag, p.schema_json) for p in pending]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.log_path)
        if self._log is not None:
            self._log = self._log + [Row(**dict(zip(COMMIT_SCHEMA.names, r))) for r in rows]
