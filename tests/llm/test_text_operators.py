"""The text operators against brute force, exact round trips and held-out labels.

The rows are made up for the tests. They include nulls, empty and long texts, repeated rows
and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import collections
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelflow.llm import archives, line_duplicates, near_duplicates
from reelflow.llm.common import likely_in
from reelflow.llm.exact_duplicates import drop_exact_duplicates, label_exact_duplicates
from reelflow.llm.line_duplicates import drop_repeated_lines, repeated_lines
from reelflow.llm.neighbours import nearest_neighbours
from reelflow.llm.packing import pack_documents
from reelflow.llm.quality import score_quality, train_quality
from reelflow.llm.sentencepiece_codec import encode_documents
from reelflow.llm.sharding import shard_by_bytes
from reelflow.llm.toxicity import learn_lexicon, score_toxicity, train_toxicity
from reelflow.session import fresh_run_folder, stored
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, digest string, n long, id string"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    base = ["\n".join(" ".join(draw.choices(words, k=draw.randint(3, 30))) for _ in range(draw.randint(1, 8)))
            for _ in range(60)]
    near = []
    for text in base[:25]:
        for _ in range(3):
            parts = text.split(" ")
            parts[draw.randrange(len(parts))] = draw.choice(words)
            near.append(" ".join(parts))
    odd = [None, None, "", " \t\n", "One", "one", "ONE\n", "a b", "É é", " ".join(draw.choices(words, k=5000))]
    return dict(enumerate(base + base[:10] + [base[0].upper()] * 20 + near + odd, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("digest", [None, "first letter"])
def test_exact_duplicates(docs, texts, digest):
    """Also with a digest under which many texts collide."""
    options = {"digest": lambda t: t.substr(1, 1)} if digest else {}
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[lower(t)].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = label_exact_duplicates(docs, hot_share=0.05, **options)
    assert {tuple(r)[:4] for r in got.collect()} == want
    kept = drop_exact_duplicates(docs.unionByName(docs), **options)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_duplicates_of_shared_and_missing_ids(spark):
    rows = [(1, "a"), (1, "b"), (2, "A"), (2, "A"), (None, "a"), (None, "c"), (None, "c"), (None, "d"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for options in ({}, {"digest": lambda t: t.substr(1, 0)}):
        kept = drop_exact_duplicates(table, **options).collect()
        want = [(1, "b"), (2, "A"), (None, "c"), (None, "d"), (3, None)]
        assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


@pytest.mark.parametrize("words, percent, cell", [(3, 90, 1000), (5, 80, 4)])
def test_near_duplicate_groups(docs, texts, words, percent, cell, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", cell)
    sets = {}
    for i, t in texts.items():
        w = lower(t).encode().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(1, i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, words=words, percent=percent)
    assert {tuple(r) for r in got.collect()} == {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("similarity, most", [(0.8, 0.42), (0.9, 0.17)])
def test_linked_sets_share_one_of_few_keys(similarity, most):
    """Sets as different as a link allows, of made-up numbers."""
    draw = np.random.default_rng(4)
    filed = size = 0
    for n in np.exp(draw.uniform(3, 7, 1500)).astype(int):
        lost = draw.integers(0, int(n * (1 - similarity)) + 1)
        grams = draw.integers(0, 2**63, n, dtype=np.uint64)
        new = draw.integers(0, 2**63, int((n - lost) / similarity - n), dtype=np.uint64)
        own, other = (near_duplicates.keys(np.unique(x), similarity) for x in (grams, np.r_[grams[lost:], new]))
        assert len(np.intersect1d(own, other))
        filed, size = filed + len(own), size + n
    assert filed < most * size


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+", blocks.getAllFiles().mkString(" ")))
    before = shuffled()
    table = stored(spark.range(1000).repartition(3, "id"), "shuffled")
    deadline = time.monotonic() + 20  # executors remove the files in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 1000


def test_near_duplicates_of_shared_and_missing_ids(spark):
    """Two texts are linked only through one without an id; ids are too large for a float."""
    big = 2**60 + 1
    first, between, last = "a b c d e f g h i j", "a b c d e f g h i k", "a b c d e f g h k l"
    rows = [(big, first), (None, between), (big + 2, last), (big + 2, "m n o"), (None, "p q r"), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = near_duplicates.near_duplicate_groups(table, words=1, percent=80).collect()
    want = [(big, 10, big), (None, 10, big), (big + 2, 10, big), (big + 2, 3, big + 2), (None, 3, None), (None, 0, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    left = near_duplicates.drop_near_duplicates(table, words=1, percent=80).collect()
    want = [(big, first), (big + 2, "m n o"), (None, "p q r"), (None, "")]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_compared_texts_are_held_one_at_a_time():
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(["x" * 100_000] * 100)], ["node", "text"])
    tracemalloc.start()
    letters = sum(len(text) for _, text in near_duplicates.one_by_one(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert letters == 10_000_000 and peak < 1_000_000


def test_repeated_lines(docs, texts):
    earlier, want = [], set()
    for i, t in texts.items():
        for k, line in enumerate((t or "").split("\n")):
            words = set(line.lower().split())
            if words:
                if any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                    want.add((i, k))
                earlier.append(words)
    assert {(r["doc_id"], r["line_no"]) for r in repeated_lines(docs).collect()} == want
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        i: t and "\n".join(line for k, line in enumerate(t.split("\n")) if (i, k) not in want) for i, t in texts.items()
    }


def test_lines_meet_without_their_words(docs, monkeypatch):
    plans = {}

    def keep_plan(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, purpose)

    monkeypatch.setattr(line_duplicates, "stored", keep_plan)
    repeated_lines(docs.limit(5))
    assert "split(" not in plans["line-pairs"]


def test_repeated_lines_of_shared_and_missing_ids(spark):
    rows = [(1, "a b c\n\nd e f"), (2, "g h i\nj k l"), (2, "A B C\nm n o"), (3, "p q r\nd e f\ns t u"), (3, "p q r\nd e f\ns t u"),
            (None, "v w x\nv w x"), (None, "y z\n1 2 3")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, "a b c\n\nd e f"), (2, "g h i\nj k l"), (2, "m n o"), (3, "p q r\ns t u"), (None, "v w x"), (None, "y z\n1 2 3")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_packing(docs, texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    rows, sequences = pack_documents(docs, capacity=64).collect(), collections.defaultdict(list)
    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(found[r["doc_id"]]) == r["start"]
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == ids
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 64 + 1


def test_shards(docs, texts):
    rows, shards = shard_by_bytes(docs, shards=5).collect(), collections.defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        shards[r["shard"]].append(r)
    assert len(rows) == len(texts) and set(shards) <= set(range(5))
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    longest = max(r["size"] for r in rows)
    totals = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(totals) - min(totals) <= 2 * longest


def test_sentencepiece_round_trip(docs, texts):
    rows = encode_documents(docs).collect()
    assert len(rows) == len(texts) and all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_archives(spark):
    pages = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://é\n", None), (4, "u", ""), (5, "u", "ü" * 9000)]
    written = archives.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_run_folder(spark, "test-archives"),
        archive_bytes=300,
    )
    got = {int(r["id"]): r for r in archives.read_archives(written).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: "1", 3: None, 4: "3", 5: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), archives.sha1_base32(data))
        assert got[i]["payload"] == (None if got[i]["refers_to"] else data)


def test_damaged_record_is_refused():
    page = collections.namedtuple("Page", "id url payload first")(1, "u", b"text", None)
    data = archives.record_bytes(page, "2026-01-01T00:00:00Z")
    assert archives.parse_record(data)["payload"] == b"text"
    for damaged in (data[:-5] + data[-4:], data.replace(b"text\r", b"tent\r")):
        with pytest.raises(ValueError):
            archives.parse_record(damaged)


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 8))
    vectors[100:140] = vectors[7]
    bad = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + bad
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in sorted(nearest_neighbours(table, table.where("vec_id % 20 = 0 OR vec_id > 899")).collect()):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20))
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q, near in found.items():
        scores = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        hits += len({i for i, _ in near} & set(want))
        assert len(near) == 5 and all(abs(scores[i] - s) < 1e-9 for i, s in near)
    assert hits >= 0.9 * 5 * len(found)


def test_neighbours_of_lone_vectors(spark):
    """Far from the crowded places, a full answer takes more leaves than elsewhere."""
    draw = np.random.default_rng(6)
    crowds = np.repeat(np.eye(24)[:12], 80, axis=0) + draw.normal(scale=0.01, size=(960, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([crowds, np.eye(24)[12:]]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    few = nearest_neighbours(table, table.where("vec_id >= 960"), recall=0.5, leaf_rows=8)
    found = collections.Counter(r["query_id"] for r in few.collect())
    assert found == {i: 5 for i in range(960, 972)}


def _auc(pairs):
    good, poor = ([s for s, y in pairs if y == k] for k in (1, 0))
    return np.mean([(g > p) + (g == p) / 2 for g in good for p in poor])


def test_learned_scores(spark):
    """Toxicity on texts that were held out; quality against labels that its model never sees."""
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labelled = docs.join(labels, "doc_id")
    scored = score_toxicity(labelled.where("doc_id % 5 = 0"), train_toxicity(labelled.where("doc_id % 5 != 0")))
    assert scored.columns == [*labelled.columns, "toxicity"]
    assert _auc([(r["toxicity"], r["toxic"]) for r in scored.collect()]) > 0.8
    rows = score_quality(labelled, train_quality(docs)).collect()
    scores = {r["doc_id"]: r["quality"] for r in rows}
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    assert _auc([(s, truth[i]) for i, s in scores.items()]) > 0.95


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (label_exact_duplicates, drop_exact_duplicates, near_duplicates.near_duplicate_groups, repeated_lines,
                pack_documents, shard_by_bytes, encode_documents):
        assert job(none).count() == 0
    assert score_quality(none, train_quality(none)).count() == 0


def test_scores_keep_any_column_and_need_no_labels(spark):
    rows = [(k, f"you are a {'rotten fool' if k % 2 else 'kind friend'} number {k}", float(k), k % 2) for k in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "_raw long, text string, _margin double, toxic long")
    score = {r["_raw"]: r for r in score_toxicity(docs, train_toxicity(docs)).collect()}
    assert all(score[k]["_margin"] == k for k in range(200)) and len(score) == 201
    assert min(score[k]["toxicity"] for k in range(1, 200, 2)) > 0.5 > max(score[k]["toxicity"] for k in range(0, 200, 2))
    for labelled in (docs.limit(0), docs.where("toxic = 1")):
        assert {r["toxicity"] for r in score_toxicity(docs, train_toxicity(labelled)).collect()} == {0.0}


def test_lexicon_is_the_same_when_counts_are_passed_on_after_every_text(spark):
    # Made-up words; with room for one term a task has nothing left to pass on at its end.
    rows = [(f"plain words number{k}" + " grubble" * (k % 2), float(k % 2)) for k in range(40)]
    texts = spark.createDataFrame(rows, "text string, toxic double")
    assert "grubble" in learn_lexicon(texts) == learn_lexicon(texts, most_held=1)


def test_bitmap_filter_loses_no_wanted_row(spark):
    rows, wanted = spark.range(20_000).withColumnRenamed("id", "key"), spark.range(0, 20_000, 97).withColumnRenamed("id", "key")
    kept = {r["key"] for r in likely_in(rows, "key", wanted).collect()}
    assert kept >= set(range(0, 20_000, 97)) and len(kept) < 3_000
    assert likely_in(rows, "key", wanted, most_slots=1).count() >= 207
    assert likely_in(rows, "key", wanted.limit(0)).count() == 0
