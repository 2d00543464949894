"""The co-acting network: people linked when they have a title in common.

The network is never built as all pairs of a title. It is kept as the bipartite set
of (title, person) memberships, which grows linearly with the credits:

* pairs sharing two or more titles meet in the smaller ones: each person's largest title
  brings nobody together, so a title that most people are in never has its pairs listed;
* connected components run the alternating large-star / small-star algorithm
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) on star
  edges that tie every member of a title to the title's least member;
* the damped random-walk rank propagates through titles and subtracts the excess
  for pairs sharing several titles, which gives the rank of the simple graph with
  one edge per distinct pair exactly.

People and titles are numbered first, so that pairs and rounds move numbers, not names.

Iterations cut their lineage with reliable checkpoints in the session's
checkpoint folder, so a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import cut_lineage, stored


def memberships(credits: DataFrame, role: str = "ACTOR") -> DataFrame:
    """Distinct (id, name) of one role: the bipartite title-person graph."""
    return credits.where(F.col("role") == role).select("id", "name").distinct()


def _cast_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("id").agg(F.count(F.lit(1)).alias("cast"))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `number`, a different whole number for each that rises in the given order; gaps occur."""
    return stored(rows.orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "numbered")


SEEN_WORDS = 8


def _seen_at(title: Column) -> tuple[Column, Column]:
    """The word and the bit that stand for a title among the 64 * SEEN_WORDS bits kept of each person."""
    place = F.pmod(F.xxhash64(title), F.lit(64 * SEEN_WORDS)).cast("int")
    return F.shiftright(place, 6), F.pmod(place, F.lit(64))


def shared_title_counts(members: DataFrame) -> DataFrame:
    """(name_a, name_b, titles_together) for name_a < name_b with at least two titles in common.

    Titles are ordered by cast, the largest last. Of two shared titles, the smaller is the last
    title of neither person, so people only have to meet in titles that are not their last. At
    most one more shared title remains: the smaller of their two last ones, if both are in it.
    A few bits of each person's titles tell for most pairs that it is not shared.
    """
    titles = numbered(_cast_sizes(members), "cast", "id").select("id", F.col("number").alias("t"))
    placed = members.join(titles, "id").select("name", "t")
    word, bit = _seen_at(F.col("t"))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    seen = F.array(*(F.bit_or(F.when(word == k, flag).otherwise(F.lit(0).cast("long"))) for k in range(SEEN_WORDS)))
    # People are numbered by their last title, so of a pair the lower number has the smaller one.
    people = numbered(
        placed.groupBy("name").agg(F.max("t").alias("last"), F.count(F.lit(1)).alias("titles"), seen.alias("seen"))
        .where("titles > 1").drop("titles"), "last", "name",
    ).withColumnRenamed("number", "p")
    coded = stored(placed.join(people, "name").select("t", "p", "last", "seen"), "network-members")
    met = coded.where("t != last")
    a, b = met.select("t", F.col("p").alias("a"), "last"), met.select("t", F.col("p").alias("b"), "seen")
    word, bit = _seen_at(F.col("last"))
    pairs = (
        a.join(b, "t").where("a < b").select("a", "b", (F.getbit(F.get("seen", word), bit) == 1).alias("asked"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.first("asked").alias("asked"))
        .where("asked OR met > 1")
    )
    in_last = coded.select(F.col("t").alias("last"), F.col("p").alias("b"), F.lit(1).alias("more"))
    first, second = (people.select(F.col("p").alias(c), F.col("name").alias(f"name_{c}")) for c in "ab")
    return (
        pairs.join(people.select(F.col("p").alias("a"), "last"), "a").join(in_last, ["last", "b"], "left")
        .select("a", "b", (F.col("met") + F.coalesce("more", F.lit(0))).alias("titles_together")).where("titles_together > 1")
        .join(first, "a").join(second, "b")
        .select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "titles_together")
    )


def _listed(pairs: DataFrame, key: str, value: str, most: int = 10_000) -> DataFrame:
    """(key, values): the values of each key in lists of about `most` at the longest, kept on the executors by key."""
    sizes = pairs.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts"))
    lists = pairs.join(sizes, key).groupBy(key, F.pmod(F.xxhash64(value), "_parts").alias("_part")).agg(
        F.collect_list(value).alias("values")
    )
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lists.select(key, "values").repartition(partitions, key).persist()


class SharedTitles:
    """Carries values from people to everyone they share titles with, for methods that do so many times.

    The memberships (id, name), each given once, are held both by person and by title where they
    are needed, so a round only moves one sum per membership each way.
    `people` has each name with its number `p` and how many `titles` it has.
    """

    def __init__(self, members: DataFrame):
        credited = members.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
        self.people = numbered(credited, "name").withColumnRenamed("number", "p")
        titles = numbered(members.select("id").distinct(), "id").withColumnRenamed("number", "t")
        coded = stored(members.join(self.people, "name").join(titles, "id").select("t", "p"), "network-members")
        self._by_person, self._by_title = _listed(coded, "p", "t"), _listed(coded, "t", "p")

    def spread(self, values: DataFrame) -> DataFrame:
        """(p, v) for each title of each person: the sum over the title's people of `v` in `values` (p, v)."""
        sums = self._by_person.join(values, "p").select(F.explode("values").alias("t"), "v").groupBy("t").agg(F.sum("v").alias("v"))
        return self._by_title.join(sums, "t").select(F.explode("values").alias("p"), "v")

    def release(self) -> None:
        self._by_person.unpersist()
        self._by_title.unpersist()


def star_edges(members: DataFrame) -> DataFrame:
    """(src, dst): every member of a title tied to the title's least member (no self loops)."""
    least = members.groupBy("id").agg(F.min("name").alias("hub"))
    return (
        members.join(least, "id")
        .where(F.col("name") != F.col("hub"))
        .select(F.col("name").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges)
    least = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nbr.where(F.col("v") > F.col("u")).join(least, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges).where(F.col("v") <= F.col("u"))
    least = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = nbr.join(least, "u")
    return (
        linked.select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .unionByName(least.select(F.col("u").alias("src"), F.col("m").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(name, component) with component the least name of the node's connected component.

    `nodes` has a `name` column; `edges` has `src`, `dst`. Alternates large-star and
    small-star until the edge set stops changing.
    """
    current = cut_lineage(edges)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = _both_ways(current).groupBy("u").agg(F.min("v").alias("p"))
    return nodes.select("name").distinct().join(parent, nodes["name"] == parent["u"], "left").select(
        "name", F.least(F.col("name"), F.coalesce("p", F.col("name"))).alias("component")
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add `component_size`: the number of nodes sharing the node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("name", "component", "component_size")


def random_walk_rank(members: DataFrame, multi_pairs: DataFrame, damping: float = 0.85,
                     tolerance: float = 1e-10, max_rounds: int = 200) -> DataFrame:
    """(name, score): the damped random-walk rank of the simple co-acting graph.

    r(v) = (1 - d) / N + d * (sum over neighbours u of r(u) / deg(u) + D / N), where D is
    the total score of people without neighbours. Neighbour sums are taken through the
    titles (each neighbour counted once per shared title) and corrected with
    `multi_pairs` (name_a, name_b, titles_together >= 2) so each neighbour counts once.

    As links go both ways, the scores solve a symmetric system in r / deg, and conjugate
    gradients need fewer rounds than repeating the walk. They end once another step of the walk
    would change the scores by less than `tolerance` in all.
    """
    network = SharedTitles(members.select("id", "name").distinct())
    people = network.people
    number = lambda name, p: people.select(F.col("name").alias(name), F.col("p").alias(p))
    pairs = stored(
        multi_pairs.join(number("name_a", "a"), "name_a").join(number("name_b", "b"), "name_b")
        .select("a", "b", (F.col("titles_together") - 1).alias("extra")), "network-pairs",
    )
    excess = _listed(
        pairs.select(F.col("a").alias("p"), F.struct(F.col("b").alias("p"), "extra").alias("to")).unionByName(
            pairs.select(F.col("b").alias("p"), F.struct(F.col("a").alias("p"), "extra").alias("to"))
        ), "p", "to",
    )

    def neighbour_sums(values: DataFrame) -> DataFrame:
        """(p, total): the sum of `v` over each person's neighbours and, once for each title, the person."""
        over = excess.join(values, "p").select(F.explode("values").alias("to"), "v").select(
            "to.p", (-F.col("to.extra") * F.col("v")).alias("v")
        )
        return network.spread(values).unionByName(over).groupBy("p").agg(F.sum("v").alias("total"))

    ones = people.select("p", F.lit(1.0).alias("v"))
    nodes = cut_lineage(people.join(neighbour_sums(ones), "p").select("p", "titles", (F.col("total") - F.col("titles")).alias("deg")))
    n, alone = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("deg") == 0, 1))).first()
    if n == 0:
        return members.sparkSession.createDataFrame([], "name string, score double")
    # Someone without neighbours scores just what everyone gets: (1 - d) / N + d * D / N.
    base = (1.0 - damping) / (n - damping * alone)
    linked = nodes.where(F.col("deg") > 0)
    links = linked.agg(F.coalesce(F.sum("deg"), F.lit(0.0))).first()[0]
    # Of each person: r / deg as x, what the scores still miss, and the search direction. All start with equal x.
    deg, even = F.col("deg"), base * (n - alone) / ((1 - damping) * max(links, 1.0))
    missing = F.lit(base) - (1 - damping) * even * deg
    state = linked.select("p", "titles", "deg", F.lit(even).alias("x"), missing.alias("missing"), (missing / deg).alias("way"))
    size = state.agg(F.coalesce(F.sum(F.col("missing") * F.col("way")), F.lit(0.0))).first()[0]
    rounds = 0
    while size * links > tolerance**2:
        if rounds == max_rounds:
            raise RuntimeError("the random-walk rank did not converge")
        rounds += 1
        sums = neighbour_sums(state.select("p", F.col("way").alias("v")))
        product = deg * F.col("way") - damping * (F.col("total") - F.col("titles") * F.col("way"))
        # Each round reads the last one several times, so its lineage is cut every round.
        state = cut_lineage(state.join(sums, "p").select("p", "titles", "deg", "x", "missing", "way", product.alias("q")))
        s = state.agg(
            F.sum(F.col("way") * F.col("q")).alias("wq"), F.sum(F.col("missing") * F.col("q") / deg).alias("mq"),
            F.sum(F.col("q") * F.col("q") / deg).alias("qq"), F.sum(F.col("missing") * F.col("missing") / deg).alias("mm"),
        ).first()
        step = size / s["wq"]
        left = max(0.0, s["mm"] - 2 * step * s["mq"] + step**2 * s["qq"])
        turn, size = left / size, left
        missing = F.col("missing") - step * F.col("q")
        state = state.select(
            "p", "titles", "deg", (F.col("x") + step * F.col("way")).alias("x"), missing.alias("missing"),
            (missing / deg + turn * F.col("way")).alias("way"),
        )
    network.release()
    excess.unpersist()
    scores = state.select("p", (F.col("x") * deg).alias("score"))
    return people.join(scores, "p", "left").select("name", F.coalesce("score", F.lit(base)).alias("score"))
