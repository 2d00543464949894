"""Phrases whose words keep company: "new york", "terms of service", found by best-first growth.

A phrase of a words is scored at each cut by how much more often its two parts meet than chance
would have it; the lowest cut counts. No phrase can score more than its first word allows, since
its count is at most that of what follows the first word. So phrases are grown from the rarest
first words on, those with the greatest bound, and growth ends in a language as soon as the
bound of all words still to come lies below the score of its last place.

Each step of growth reads the texts once, and counts what follows a limited set of phrases that
is sent to every task: first pairs, then whatever longer phrases consist of frequent pairs. The
counts themselves stay distributed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 4_000_000
# A-Z become small, tabs spaces, and whatever ends a piece a full stop.
LETTERS = bytes(ord(".") if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
FILTER_BITS = 2**26
# Nearly all that is shuffled are pairs, most of them rare. Those of many words are counted in parts, each of which
# leaves the disk before the next.
PAIR_PARTS, FEW_WORDS = 2, 1000
COUNTED = "lang string, phrase string, n long, left_low long, left_high long"


def coded_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words of `texts` as numbers, and the words themselves; number 0 is the end of a piece."""
    flat = b" . ".join([b".", *(t.encode("utf-8", "surrogatepass").translate(LETTERS).replace(b".", b" . ") for t in texts), b"."])
    tokens = flat.split()
    column = np.empty(len(tokens), object)
    column[:] = tokens
    return pd.factorize(column)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """(language, texts) in slices of bounded size."""
    for batch in batches:
        held: dict[str, tuple[list[str], int]] = {}
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            lang, text = lang.as_py(), text.as_py()
            texts, size = held.pop(lang, ([], 0))
            texts.append(text)
            if size + len(text) >= SLICE_BYTES:
                yield lang, texts
            else:
                held[lang] = texts, size + len(text)
        for lang, (texts, _) in held.items():
            yield lang, texts


def to_batch(lang: str, phrases: pa.Array, counts: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None) -> pa.RecordBatch:
    columns = [pa.repeat(pa.scalar(lang), len(phrases)), phrases.cast(pa.string()), pa.array(counts, pa.int64())]
    columns += [pa.nulls(len(phrases), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (low, high)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "left_low", "left_high"])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in slices(batches):
        codes, words = coded_words(texts)
        yield to_batch(lang, pa.array(words[1:], pa.binary()), np.bincount(codes, minlength=len(words))[1:])


def count_longer(prefixes: dict[str, list[bytes]], longest: int, known: np.ndarray, pairs: np.ndarray, later: np.ndarray):
    """A counter of every phrase that begins with one of `prefixes` (all of one length), up to `longest` words.

    The filters keep out most phrases too rare to matter: `known` has the frequent words,
    `pairs` the frequent pairs among words that have been grown, `later` all other words. When
    pairs are grown, they are counted once more themselves, and with each count come the least
    and greatest hash of the word on its left, 0 where a piece begins.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in slices(batches):
            wanted = prefixes.get(lang)
            if not wanted:
                continue
            codes, words = coded_words(texts)
            at = {w: n for n, w in enumerate(words)}
            size = wanted[0].count(b" ") + 1
            rows = [[at.get(w, -1) for w in p.split(b" ")] for p in wanted]
            grams = np.array([r for r in rows if -1 not in r], "int64").reshape(-1, size)
            if not len(grams):
                continue
            hashes = np.fromiter(map(crc32, words), "int64", len(words))
            frequent, waits = holds(known, hashes), holds(later, hashes)
            frequent[0] = False
            side = pd.util.hash_array(words, categorize=False).view("int64")
            side[0] = 0
            spelt = pa.array(words, pa.binary())
            codes = np.append(codes, np.zeros(longest, codes.dtype))
            # `mark` numbers the phrases of the present length; places with any other phrase drop out.
            place = np.arange(1, len(codes) - longest)
            mark, branch = np.zeros(len(place), "int64"), np.zeros(len(grams), "int64")
            for k in range(size):
                keys, branch = np.unique(branch * len(words) + grams[:, k], return_inverse=True)
                mine = mark * len(words) + codes[place + k]
                found = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
                hit = keys[found] == mine
                place, mark = place[hit], found[hit]

            def groups(key: np.ndarray) -> pa.RecordBatch:
                """The phrases at `place`, which is in order of `key`, a number for each phrase."""
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                phrases = pc.binary_join_element_wise(*(spelt.take(pa.array(codes[place[first] + k])) for k in range(size)), b" ")
                counts, left = np.diff(np.append(first, len(key))), side[codes[place - 1]]
                if longest == 2:  # most pairs are too rare to matter: their left sides can wait
                    return to_batch(lang, phrases, counts)
                return to_batch(lang, phrases, counts, np.minimum.reduceat(left, first), np.maximum.reduceat(left, first))

            if size == 2 and len(place):
                order = np.argsort(mark, kind="stable")
                place, mark = place[order], mark[order]
                yield groups(mark)
            while size < longest and len(place):
                last, new = codes[place + size - 1], codes[place + size]
                good = frequent[new]
                if size > 1:
                    good &= waits[last] | holds(pairs, pair_hash(hashes[last], hashes[new]))
                place, key = place[good], mark[good] * len(words) + new[good]
                order = np.argsort(key, kind="stable")
                place, key = place[order], key[order]
                if not len(key):
                    break
                size += 1
                yield groups(key)
                mark = np.cumsum(np.append(False, key[1:] != key[:-1]))

    return count


def pair_hash(first, second):
    """One number for two hashed words, the same for numpy arrays and for columns."""
    return first * 31 + second


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % FILTER_BITS
    return (bitmap[bits >> 3] >> (bits & 7).astype("uint8")) & 1 == 1


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The column `hash` as a bitmap of fixed size, whatever the number of rows."""
    bit = F.col("hash") % FILTER_BITS + 1  # Spark numbers bits and buckets from 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    found = np.zeros(FILTER_BITS // 8, "uint8")
    for part in parts.collect():
        bits = np.frombuffer(part["bits"], "uint8")
        found[(part["bucket"] - 1) * len(bits) : part["bucket"] * len(bits)] = bits
    return found


def word_hash(words: Column) -> Column:
    return F.crc32(words.cast("binary"))


def words_in(phrase: Column | str) -> Column:
    return F.size(F.split(phrase, " "))


def leading(phrase: Column | str, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), 1, size), " ")


class Growth:
    """Counts of phrases, grown by reading the texts: words to pairs, and pairs to all that is longer."""

    def __init__(self, texts: DataFrame, least: int, longest: int, frontier: int):
        self.texts, self.least, self.longest, self.frontier = texts, least, longest, frontier
        counted = stored(
            texts.mapInArrow(count_words, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts"
        )
        self.totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
        self.words = counted.where(F.col("n") >= least)
        self.known = bitmap_of(self.words.select(word_hash(F.col("phrase")).alias("hash")))
        self.phrases = self.words.withColumn("only", F.lit(False))
        self.pairs = self.phrases.limit(0)
        self.grown = self.words.select("lang", "phrase").limit(0)

    def grow(self, prefixes: DataFrame, size: int) -> None:
        """Count what follows the words (`size` 1) or pairs (`size` 2) in `prefixes` (lang, phrase), unless that is known."""
        todo = stored(prefixes.distinct().join(self.grown, ["lang", "phrase"], "left_anti"), "phrase-frontier")
        many = todo.count()
        parts = -(-many // self.frontier)
        if size == 1 and many > FEW_WORDS:
            parts = max(parts, PAIR_PARTS)
        pairs = later = np.zeros(FILTER_BITS // 8, "uint8")
        if parts and size > 1:
            word = F.split("phrase", " ")
            pairs = bitmap_of(self.phrases.where(words_in("phrase") == 2).select(pair_hash(word_hash(word[0]), word_hash(word[1])).alias("hash")))
            waiting = self.words.join(self.grown, ["lang", "phrase"], "left_anti")
            later = bitmap_of(waiting.select(word_hash(F.col("phrase")).alias("hash")))
        for part in range(parts):  # each is small enough to send to every task
            chosen: dict[str, list[bytes]] = {}
            for r in todo.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part).collect():
                chosen.setdefault(r["lang"], []).append(r["phrase"].encode("utf-8"))
            count = count_longer(chosen, 2 if size == 1 else self.longest, self.known, pairs, later)
            counts = self.texts.mapInArrow(count, COUNTED)
            if size == 1:
                found = self.frequent_pairs(counts)
            else:
                low, high = F.min("left_low"), F.max("left_high")
                found = counts.groupBy("lang", "phrase").agg(
                    F.sum("n").alias("n"), F.coalesce((low == high) & (low != 0), F.lit(False)).alias("only")
                ).where(F.col("n") >= self.least)
            found = stored(found, "phrase-counts")
            if size == 1:
                self.phrases = self.phrases.unionByName(found)
            else:
                self.phrases = self.phrases.unionByName(found.where(words_in("phrase") > 2))
                self.pairs = self.pairs.unionByName(found.where(words_in("phrase") == 2))
        if parts:
            self.grown = self.grown.unionByName(todo)

    def frequent_pairs(self, counts: DataFrame) -> DataFrame:
        """Summed `counts` of pairs. Most pairs are rare and still have to be shuffled, so each goes as one key and its count."""
        key = F.concat("lang", F.lit("\n"), "phrase")  # no phrase holds a line end
        return (
            counts.groupBy(key.alias("key")).agg(F.sum("n").alias("n")).where(F.col("n") >= self.least)
            .withColumn("phrase", F.substring_index("key", "\n", -1))
            .select(F.expr("left(key, length(key) - length(phrase) - 1)").alias("lang"), "phrase", "n", F.lit(False).alias("only"))
        )

    def candidates(self, roots: DataFrame) -> DataFrame:
        """(lang, phrase, n): phrases that begin with one of `roots` and are not always part of one longer phrase."""
        size = words_in("phrase")
        # Pairs that begin with a root have been grown, and their left sides are known from that.
        phrases = self.phrases.where(size > 2).unionByName(self.pairs)
        longer = self.phrases.where(size > 2).select("lang", leading("phrase", size - 1).alias("phrase"), F.col("n").alias("most"))
        return (
            phrases.withColumn("root", leading("phrase", 1)).join(roots, ["lang", "root"], "left_semi")
            .join(longer.groupBy("lang", "phrase").agg(F.max("most").alias("most")), ["lang", "phrase"], "left")
            .where((size == self.longest) | (~F.col("only") & (F.coalesce("most", F.lit(0)) < F.col("n"))))
            .select("lang", "phrase", "n")
        )


def score_phrases(candidates: DataFrame, growth: Growth) -> DataFrame:
    """`candidates` with the count of both parts, `l` and `r`, and the score at their lowest cut."""
    counts = growth.phrases.select("lang", "phrase", "n")
    cut = F.explode(F.sequence(F.lit(1), words_in("phrase") - 1)).alias("cut")
    word = F.split("phrase", " ")
    parts = candidates.select("lang", "phrase", F.col("n").alias("a"), cut).select(
        "*", F.array_join(F.slice(word, 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(word, F.col("cut") + 1, F.size(word)), " ").alias("rest"),
    )
    scored = (
        parts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(growth.totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(18,0)) * cast(n AS decimal(15,0))) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))"))
    )
    lowest = F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("at")
    return scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "at.*")


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, least: int = 100, longest: int = 5, keep: int = 2000,
    frontier: int = 200_000,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `keep` phrases of greatest score.

    Texts are lower-cased (A-Z only) and cut into pieces at any of `.,;:!?` and line ends; words
    stand between spaces and tabs. A phrase has 2 to `longest` words of one piece and occurs
    `a` >= `least` times, overlaps included. Cut into two parts that occur `l` and `r` times, it
    scores floor(1000 * a * n / (l * r)) among the `n` words of its language; the lowest cut
    counts, of equals the first. A phrase that only ever occurs as part of one longer phrase
    is left out. Order is by score, then `a`, both descending, then the phrase.

    A null language is `und`; null and empty texts have no words. Repeated rows count each time.
    At most `frontier` phrases are sent to the tasks at once.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    growth = Growth(texts.where("text IS NOT NULL"), least, longest, frontier)
    bound = F.expr("(1000 * cast(total AS decimal(18,0))) div n")
    waiting = stored(growth.words.join(growth.totals, "lang").select("lang", "phrase", bound.alias("bound")), "first-words")
    best, first_words = None, None
    while True:
        front = stored(waiting.orderBy(F.desc("bound"), "lang", "phrase").limit(frontier), "phrase-roots")
        if best is not None and front.isEmpty():
            return best
        first_words = front if first_words is None else first_words.unionByName(front)
        waiting = stored(waiting.join(front, ["lang", "phrase"], "left_anti"), "first-words")
        roots = first_words.select("lang", F.col("phrase").alias("root"))
        growth.grow(first_words.select("lang", "phrase"), 1)
        pairs = growth.phrases.where(words_in("phrase") == 2).withColumn("root", leading("phrase", 1))
        growth.grow(pairs.join(roots, ["lang", "root"], "left_semi").select("lang", "phrase"), 2)
        candidates = stored(growth.candidates(roots), "phrase-candidates")
        # The end of a phrase may begin with a word whose turn has not come: count it by itself.
        words, size = F.split("phrase", " "), words_in("phrase")
        for head in (1, 2):
            heads = F.transform(F.sequence(F.lit(2), size - head), lambda at: F.array_join(F.slice(words, at, F.lit(head)), " "))
            growth.grow(candidates.where(size > head + 1).select("lang", F.explode(heads).alias("phrase")), head)
        order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(
            score_phrases(candidates, growth).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
            "collocations",
        )
        last = best.where(F.col("rank") == keep).select("lang", F.col("score").alias("to_beat"))
        waiting = stored(
            waiting.join(last, "lang", "left").where("to_beat IS NULL OR bound >= to_beat").drop("to_beat"), "first-words"
        )
