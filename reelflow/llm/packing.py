"""Pack tokenised documents into training sequences of fixed length.

The plan is made over the histogram of lengths, not over documents: best-fit, longest
first, places all pieces of one length at once into the fullest sequences that can take
them. That costs the same for a thousand documents as for a billion, and gives a small
table of slots. A document then takes the slot that matches its rank among the pieces
of its length.
"""

from __future__ import annotations

import bisect
import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import gapless_rank
from reelflow.session import stored
from reelflow.llm.encoding import text_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Slots = list[tuple[int, int, int, int, int, int]]


def plan_slots(counts: dict[int, int], capacity: int) -> Slots:
    """Where the pieces of each length go: (length, first_rank, last_rank, first_sequence, each, offset).

    Pieces with ranks from `first_rank` to `last_rank` fill sequences from `first_sequence`
    on, `each` pieces to a sequence, the first of them at `offset`. Work and size depend on
    the number of different lengths (at most `capacity`), not on the number of pieces.
    """
    slots: Slots = []
    room: dict[int, list[list[int]]] = {}  # free tokens -> runs of sequences [first, how many]
    free: list[int] = []  # the keys of room, in order
    opened = 0

    def put(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in room:
                bisect.insort(free, space)
                room[space] = []
            room[space].append([first, n])

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, n = room[space].pop()
                if not room[space]:
                    del room[space]
                    free.pop(at)
            else:
                space, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = space // length
            full = min(n, left // each)
            if full:
                slots.append((length, rank, rank + full * each - 1, first, each, capacity - space))
                rank, left = rank + full * each, left - full * each
                put(space - each * length, first, full)
            if full < n and left:  # fewer pieces are left than this sequence could take
                slots.append((length, rank, rank + left - 1, first + full, each, capacity - space))
                put(space - left * length, first + full, 1)
                full, left = full + 1, 0
            put(space, first + full, n - full)
    return slots


def tokenise(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, end_id: int, capacity: int) -> DataFrame:
    """(id, piece, start, length, ids): each document's ids and `end_id`, cut only beyond `capacity`."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.iloc[k : k + 200]
                rows = [
                    (i, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at : 4 * (at + capacity)])
                    for i, ids in zip(part["id"], (x + end for x in encode(list(part["text"]))), strict=True)
                    for at in range(0, len(ids) // 4, capacity)
                ]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", *,
    capacity: int = 2048, end_id: int = 0,
) -> DataFrame:
    """(id, piece, start, length, ids, sequence_id, offset): every piece's place in a sequence.

    `tokenizer` is the path of a tokenizers file on every executor (by default
    `word_bpe_49k.json` in the folder TOKENIZER_DIR). A document is its ids and `end_id`;
    a null or empty text is `end_id` alone. Only documents longer than `capacity` are cut.
    `ids` holds little-endian unsigned 32-bit ids. Ordered by `offset`, the pieces of a
    sequence follow each other without gaps. Repeated rows are packed as often as they
    come; other columns are ignored; an empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(tokenise(docs, tokenizer, id_col, text_col, end_id, capacity), "packing-ids")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long",
    )
    ranked = gapless_rank(pieces, ["length"], "id", "rank")
    within = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            F.col("id").alias(id_col), "piece", "start", "length", "ids",
            (F.col("first_sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + within % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )
