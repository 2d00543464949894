"""Find and remove lines that repeat an earlier line of the corpus, exactly or nearly.

This is an exact set-similarity join over the words of lines, in DataFrame operations only.
Each line's words are put in order of rarity. Two lines whose word sets are similar enough
must share one of their rarest words (the prefix), so lines only meet under those. Before a
pair is verified on its full sets it has to pass three bounds: on the lines' lengths, on how
many words can follow the shared one, and on a 64-bit sketch of which words differ.

Rarity comes from word counts in a table of fixed size. It only decides which words lines
meet under; a word's place is the same everywhere, so no pair is lost when two words share
a count.

Only a line's prefix, as numbers, is stored and shuffled. Words are read again from the texts
for the few lines that meet another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import likely_in
from reelflow.session import stored

BUCKET_BITS, ROW_BITS = 21, 11


def _spaced(text: Column) -> Column:
    """A text in lower case whose words stand between spaces, in the lines it had."""
    return F.replace(F.replace(F.lower(text), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def _bucket(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS).cast("int")


def word_levels(texts: DataFrame) -> bytes:
    """How common the words of the column `text` are, a character for each bucket: a space for a single use, then 4 on for each doubling."""
    level = F.least(F.lit(126), 32 + F.floor(4 * F.log2(F.col("count").cast("double"))))
    # For a plain `explode` the planner would split each text once more, to see whether there is anything in it.
    words = texts.select(F.explode_outer(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("w"))
    counts = words.groupBy(_bucket(F.xxhash64("w")).alias("b")).count()
    every = texts.sparkSession.range(1 << BUCKET_BITS).select(F.col("id").cast("int").alias("b"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("b", "level"))), lambda x: x["level"])
    rows = (
        every.join(counts.select("b", F.char(level).alias("level")), "b", "left")
        .select(F.shiftright("b", ROW_BITS).alias("row"), "b", F.coalesce("level", F.lit(" ")).alias("level"))
        .groupBy("row").agg(F.array_join(in_order, "").alias("levels"))
    )
    return "".join(r["levels"] for r in sorted(stored(rows, "word-levels").collect())).encode()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80
) -> DataFrame:
    """(id, line_no, match_id, match_line_no, similarity): every line that repeats an earlier one.

    Lines are ordered by document id, then by their number in the text, from 0. A line is
    listed when any earlier line shares at least `percent` % of the two lines' distinct words,
    whether or not that line is listed itself; the match is the earliest such line found
    equal, or else similar. Lines without words are never listed; neither are those of null
    or empty texts. Rows that repeat an id are taken as one text's lines twice. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), _spaced(F.col(text_col)).alias("text"))
    levels = F.lit(word_levels(texts))
    lines = texts.select("id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")).select(
        F.struct("id", "line_no").alias("at"), F.unhex(F.md5("line")).alias("digest"), "line"
    )

    def ranked(word: Column) -> Column:
        """A hashed word as a number that orders by rarity first."""
        level = F.ascii(F.substring(levels, _bucket(word) + 1, F.lit(1)).cast("string"))
        return F.shiftleft((level - 32).cast("long"), 56).bitwiseOR(word.bitwiseAND((1 << 56) - 1))

    flip = lambda seen, w: seen.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int")))
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
    n = F.size("words")
    prefix = n - F.ceil(n * percent / 100 - 1e-9).cast("int") + 1
    # Of each line only what it is filed under is kept; the few that meet others are read again.
    brief = stored(
        lines.select("at", "digest", F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("words"))
        .select("at", "digest", F.sort_array(F.transform("words", ranked)).alias("words"))
        .select("at", "digest", n.alias("n"), F.aggregate("words", F.lit(0).cast("long"), flip).alias("sketch"),
                F.slice("words", F.lit(1), prefix).alias("prefix")),
        "lines",
    ).where("n > 0")
    first = stored(
        brief.groupBy("digest").agg(
            F.min("at").alias("at"), F.count(F.lit(1)).alias("lines"), *(F.first(c).alias(c) for c in ("n", "sketch", "prefix"))
        ),
        "line-classes",
    )
    repeats = (
        brief.select("digest", "at").join(first.where("lines > 1").select("digest", F.col("at").alias("match")), "digest")
        .where(F.col("at") > F.col("match")).select("at", "match", F.lit(1.0).alias("similarity"))
    )
    node = F.xxhash64("digest").alias("node")
    filed = first.select(node, "n", "sketch", F.posexplode("prefix").alias("place", "word")).where(
        F.shiftright("word", 56) > 0  # a word used once brings nothing together
    )
    a, b = filed.alias("a"), filed.alias("b")
    shared = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-9)
    after = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = stored(
        a.join(
            b,
            (F.col("a.word") == F.col("b.word")) & (F.col("a.node") > F.col("b.node")) & (after >= shared)
            & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= F.col("a.n") + F.col("b.n") - 2 * shared),
        ).select(F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct(),
        "line-pairs",
    )
    needed = stored(pairs.select("node").unionByName(pairs.select(F.col("other").alias("node"))).distinct(), "line-nodes")
    met = first.select(node, "at").join(needed, "node", "left_semi").select("at")
    sets = stored(
        likely_in(lines.select(node, "at", "line"), "node", needed).join(met, "at")
        .select("node", "at", F.array_remove(F.array_distinct(F.split("line", " ")), "").alias("words")),
        "line-sets",
    )
    both = F.size(F.array_intersect("words", "other_words"))
    similarity = both / (F.size("words") + F.size("other_words") - both)
    near = (
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("other"), F.col("at").alias("other_at"), F.col("words").alias("other_words")), "other")
        .where(100 * both >= percent * (F.size("words") + F.size("other_words") - both))
        .select(F.greatest("at", "other_at").alias("at"), F.least("at", "other_at").alias("match"), similarity.alias("similarity"))
    )
    best = F.min_by(F.struct("match", "similarity"), F.struct(-F.floor("similarity"), F.col("match"))).alias("best")
    return repeats.unionByName(near).groupBy("at").agg(best).select(
        F.col("at.id").alias(id_col), "at.line_no", F.col("best.match.id").alias(f"match_{id_col}"),
        F.col("best.match.line_no").alias("match_line_no"), "best.similarity",
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80
) -> DataFrame:
    """The rows of `docs`, with all their columns, whose texts have lost every line that `repeated_lines` lists.

    The lines left keep their order; lines without words stay. A text that loses all its
    lines becomes empty. Texts are told apart when they share an id or have none. Rows that
    repeat an id with the same text are one document and leave one row.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    keyed = docs.withColumn("_doc", key)
    listed = repeated_lines(keyed.select("_doc", F.col(text_col).alias("text")), "_doc", percent=percent)
    lost = stored(listed.groupBy("_doc").agg(F.collect_list("line_no").alias("_lost")), "lines-lost")
    repeated = stored(keyed.groupBy("_doc").count().where("count > 1").select("_doc"), "line-documents")
    if not repeated.isEmpty():
        once = keyed.join(repeated, "_doc", "left_semi").dropDuplicates(["_doc"])
        keyed = keyed.join(repeated, "_doc", "left_anti").unionByName(once)
    # Split before the join, so that a text is split once and not for each line that stays.
    lines = keyed.withColumn(text_col, F.split(text_col, "\n")).join(lost, "_doc", "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(text_col) - 1), "_lost")
    left = F.when(F.col("_lost").isNull(), F.col(text_col)).otherwise(F.transform(numbers, lambda n: F.get(text_col, n)))
    return lines.withColumn(text_col, F.array_join(left, "\n")).select(*docs.columns)
