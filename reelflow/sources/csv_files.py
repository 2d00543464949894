"""Reading and writing headed CSV files on any Hadoop file system.

Snapshots that arrive as files (rather than as rows of a landing table) are read with
Spark's own CSV source. Its defaults corrupt such files, so the options are set
explicitly: quoted fields may span lines (`multiLine`), a doubled quote is one quote
(`escape='"'`), values keep their spaces, and a malformed record fails the read
unless a permissive mode is asked for. Every column is read as text and named by the
file header in upper case; values equal to a missing-value token become NULL.

With `multiLine` a file is read by one task, so parallelism comes from the number of
files; all files of one read must share a header order (Spark binds the columns of a
headed file by position; a file whose header differs fails the read).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.columns import MISSING_TOKENS, missing_to_null

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_snapshot(spark: SparkSession, path: str, mode: str = "FAILFAST", infer_types: bool = False,
                      tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """A headed CSV snapshot with upper-cased column names and missing tokens as NULL.

    `mode` is Spark's parse mode: FAILFAST (default) raises on a record with too many or
    too few fields, PERMISSIVE pads short records with NULL and cuts long ones.
    `infer_types` lets Spark infer column types from the data instead of keeping text.
    """
    reader = spark.read.options(**READ_OPTIONS).option("mode", mode)
    if infer_types:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    df = df.toDF(*[c.upper() for c in df.columns])
    toks = list(tokens)
    return df.select(
        *[(missing_to_null(c, toks) if dict(df.dtypes)[c] == "string" else df[c]).alias(c) for c in df.columns]
    )


def landed_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files under `folder/kind=<kind>/batch_id=<batch>/`, one row each with the whole `body`.

    `arrival_id` is a hash of the path, `landed_at` when the file was last written. Parse bodies with `csv_text.parse_csv_bodies`,
    which binds the columns of each file by its own header. Spark lists no files of zero
    bytes, so those are not seen; a file of nothing but line ends is, as an empty one.
    """
    files = (
        spark.read.schema("body string, kind string, batch_id string").option("wholetext", "true")
        .format("text").load(folder)
    )
    return files.select(
        F.xxhash64("_metadata.file_path").alias("arrival_id"), F.col("_metadata.file_path").alias("path"), "kind", "batch_id",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), "body",
    )


def write_csv_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write `df` as headed CSV that `read_csv_snapshot` reads back unchanged.

    Only empty strings change: they are read back as NULL, as missing values.
    """
    out = df.coalesce(files) if files else df
    out.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)
