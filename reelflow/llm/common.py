"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, most_slots: int = 2**18) -> DataFrame:
    """`rows` without nearly all whose `key` is not in `wanted`; run it before a semi join on `key`.

    The wanted keys are hashed into a bitmap of 16 bits each, held as one long per 64 bits, and
    the rows are looked up in it where they lie. At most `most_slots` longs are broadcast; with
    more keys than they serve well, more rows pass, and none that is wanted is ever lost.
    """
    slots = min(most_slots, 1 << max(4, (wanted.count() // 4).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(64 * slots))
    slot, bit = F.shiftright(place, 6).alias("_slot"), F.pmod(place, F.lit(64)).cast("int")
    bits = wanted.select(slot, bit.alias("_bit")).groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot")
    return found.where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def gapless_rank(rows: DataFrame, groups: list[str], by: str, name: str, chunk_rows: int = 20_000) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in column `name`, whatever a group's size.

    No task holds a whole group: `by` is hashed into chunks of about `chunk_rows` rows,
    rows are numbered inside their chunk, and the chunk's offset is the running total of
    the group's earlier chunks. The order is fixed by the rows alone, so a recomputed
    task gives the same numbers. Rows equal in every column are interchangeable.
    `rows` must not have columns named `_chunk`, `_before` or `_at`.
    """
    chunks = max(1, -(-rows.count() // chunk_rows))
    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(by), F.lit(chunks)))
    keys = [*groups, "_chunk"]
    sizes = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_at"))
    earlier = W.partitionBy(*groups).orderBy("_chunk").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_at").over(earlier), F.lit(0)).alias("_before"))
    order = [by, *(c for c in rows.columns if c != by)]
    return (
        chunked.withColumn("_at", F.row_number().over(W.partitionBy(*keys).orderBy(*order)))
        .join(offsets, keys)
        .select(*rows.columns, (F.col("_before") + F.col("_at") - 1).cast("long").alias(name))
    )
