"""Deal documents into shards of nearly equal bytes with a k-d tree over their metadata.

Every node of the tree is cut at a weighted median (by bytes) along the metadata
dimension in which it is widest, until each leaf is one shard. Medians come from
distributed histograms, refined where the median falls; only the histograms' few
thousand sums reach the driver. Everything else is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import gapless_rank
from reelflow.session import stored

# A coordinate is 12 bits of the dimension's value, then 36 bits that order units of one
# value. Each histogram resolves 12 bits more.
STEP_BITS, STEPS = 12, 4
AXES = ("by_length", "by_source", "by_language")


def _bucket(value: Column) -> Column:
    """A string's place on its axis: 12 bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - STEP_BITS)


def _leaf(tree: dict, node: int) -> Column:
    """The node a unit lies in, through the cuts made so far."""
    if node not in tree:
        return F.lit(node)
    axis, cut = tree[node]
    return F.when(F.col(axis) < F.lit(cut), _leaf(tree, 2 * node)).otherwise(_leaf(tree, 2 * node + 1))


def _cuts(units: DataFrame, tree: dict, parts: dict[int, int], tolerance: float) -> dict[int, tuple[str, int]]:
    """For each node that holds several shards, the axis and coordinate where it is cut."""
    placed = units.withColumn("node", _leaf(tree, 1)).where(F.col("node").isin(list(parts)))
    top = (STEPS - 1) * STEP_BITS
    extent = placed.groupBy("node").agg(
        F.sum("bytes").alias("bytes"),
        *(
            (F.max(F.shiftright(a, top)) - F.min(F.shiftright(a, top))).alias(a)
            for a in AXES
        ),
    ).collect()
    axis = {r["node"]: max(AXES, key=lambda a: r[a]) for r in extent}
    aim = {r["node"]: r["bytes"] * (parts[r["node"]] // 2) / parts[r["node"]] for r in extent}
    slack = {r["node"]: tolerance * r["bytes"] / parts[r["node"]] for r in extent}
    low, below, cut = dict.fromkeys(axis, 0), dict.fromkeys(axis, 0), {}
    for step in range(1, STEPS + 1):
        left = [n for n in axis if n not in cut]
        if not left:
            break
        shift = (STEPS - step) * STEP_BITS
        inside, at = F.lit(False), F.lit(None).cast("long")
        for n in left:
            here = (F.col("node") == n) & (F.shiftright(axis[n], shift + STEP_BITS) == low[n] >> (shift + STEP_BITS))
            inside, at = inside | here, F.when(here, F.shiftright(axis[n], shift)).otherwise(at)
        bins = placed.where(inside).groupBy("node", at.alias("bin")).agg(F.sum("bytes").alias("bytes")).collect()
        for n in left:
            for b, size in sorted((r["bin"], r["bytes"]) for r in bins if r["node"] == n):
                if below[n] + size >= aim[n]:
                    over, under = below[n] + size - aim[n], aim[n] - below[n]
                    low[n] = b << shift
                    if min(over, under) <= slack[n] or step == STEPS:
                        cut[n] = (axis[n], (b if under <= over else b + 1) << shift)
                    break
                below[n] += size
            else:
                cut[n] = (axis[n], 1 << (STEPS * STEP_BITS))
    return cut


def shard_by_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    language_col: str = "lang", *, shards: int | None = None, target_bytes: int = 256 << 20,
    overhead: int = 8, tolerance: float = 0.002, group_share: float = 0.01,
) -> DataFrame:
    """(id, size, text_crc32, shard, slot): each row's shard and its gapless place in it.

    `shards` shards are made, or as many as `target_bytes` asks for. A row's size is its
    text's UTF-8 bytes plus `overhead`; a null text has none. Shards differ in bytes by
    little more than one text. Equal texts go to one shard, unless together they weigh
    over `group_share` of a shard; such a group is spread so that it cannot fill one.
    Null sources and languages are values like others. Repeated rows each get a slot.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.col(language_col).cast("string"), F.lit("")).alias("language"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    most = max(1.0, group_share * total / shards)
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.max("size").alias("one"),
        F.min("source").alias("source"), F.min("language").alias("language"),
    )
    # At most shards / group_share groups weigh more than `most`, so they fit a broadcast.
    heavy = groups.where((F.col("bytes") > most) & (F.col("n") > 1)).select(
        "group", F.least(F.col("n"), F.ceil(F.col("bytes") / most)).cast("long").alias("pieces")
    )
    spread = lambda df: df.join(F.broadcast(heavy), "group", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0))
    )
    rows = spread(rows)
    within = F.shiftrightunsigned(F.xxhash64("group", "piece"), 64 - (STEPS - 1) * STEP_BITS)
    axis = lambda value: F.shiftleft(value.cast("long"), (STEPS - 1) * STEP_BITS).bitwiseOR(within)
    # Length counts in 1/100 of a doubling, source and language by their hashes.
    length = F.least(F.lit((1 << STEP_BITS) - 1), F.floor(F.log2(F.col("one")) * 100))
    units = stored(
        rows.groupBy("group", "piece")
        .agg(F.sum("size").alias("bytes"), F.max("size").alias("one"), F.min("source").alias("source"),
             F.min("language").alias("language"))
        .select("bytes", "group", "piece", axis(length).alias(AXES[0]), axis(_bucket(F.col("source"))).alias(AXES[1]),
                axis(_bucket(F.col("language"))).alias(AXES[2])),
        "shard-units",
    )
    tree: dict[int, tuple[str, int]] = {}
    parts, first = {1: shards}, {1: 0}
    while open_nodes := {n: k for n, k in parts.items() if k > 1 and n not in tree}:
        found = _cuts(units, tree, open_nodes, tolerance)
        for n, k in open_nodes.items():
            tree[n] = found.get(n, (AXES[0], 0))  # a node without rows
            parts[2 * n], parts[2 * n + 1] = k // 2, k - k // 2
            first[2 * n], first[2 * n + 1] = first[n], first[n] + k // 2
    shard = F.create_map(*(F.lit(x) for n, k in parts.items() if k == 1 for x in (n, first[n])))
    leaves = units.select("group", "piece", F.element_at(shard, _leaf(tree, 1)).alias("shard"))
    dealt = rows.join(leaves, ["group", "piece"]).select("id", "size", "text_crc32", "shard")
    return gapless_rank(dealt, ["shard"], "id", "slot").withColumnRenamed("id", id_col)
