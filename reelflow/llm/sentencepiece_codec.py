"""Encode and decode text with a SentencePiece model through the tokenizers library.

The model file is parsed and rebuilt: normaliser, the marker that stands for a space,
scores (as merge ranks for BPE models, as they are for unigram models) and bytes for
characters without a piece. Before any text is encoded, the rebuilt tokeniser must agree
with the SentencePiece library on a set of probes.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.encoding import WordCache, _packed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK = "▁"
PROBES = [
    "", " ", "Two words.", "  a   b  ", "line\nbreak\n\n", "tab\there", "naïve Straße, ¿qué? 漢字 🙂",
    "1234567 3.14", "don't, DON'T", "x" * 60, "á ▁ \xa0b", "<s> </s> <unk> <0x41>", "end ",
]


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    joined = [
        (-score, piece, k) for piece, score in scores.items() for k in range(1, len(piece))
        if piece[:k] in scores and piece[k:] in scores
    ]
    return [(piece[:k], piece[k:]) for _, piece, k in sorted(joined)]


def rebuild(path: str):
    """(tokeniser, model proto) for a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    spec = proto.ModelProto()
    with open(path, "rb") as f:
        spec.ParseFromString(f.read())
    kinds = proto.ModelProto.SentencePiece
    bytes_too = spec.trainer_spec.byte_fallback
    unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
    if spec.trainer_spec.model_type == proto.TrainerSpec.BPE:
        usable = {p.piece: p.score for p in spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        model = models.BPE(
            {p.piece: i for i, p in enumerate(spec.pieces)}, _merges(usable), unk_token=spec.pieces[unknown].piece,
            fuse_unk=True, byte_fallback=bytes_too,
        )
    elif spec.trainer_spec.model_type == proto.TrainerSpec.UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in spec.pieces], unknown, bytes_too)
    else:
        raise ValueError("only BPE and unigram models are known")
    rules = spec.normalizer_spec
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokeniser = Tokenizer(model)
    tokeniser.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokeniser.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix
    )
    return tokeniser, spec


def _cut_at(spec) -> re.Pattern | None:
    """Where a text can be cut so that no piece spans a cut: before the spaces of a word, around line ends."""
    plain = spec.normalizer_spec.name == "identity" and not spec.normalizer_spec.remove_extra_whitespaces
    if not plain or spec.trainer_spec.model_type != 2:
        return None
    if any(MARK in p.piece.lstrip(MARK) or "\n" in p.piece for p in spec.pieces):
        return None
    return re.compile(rf"\n|[ {MARK}]*[^ {MARK}\n]+|[ {MARK}]+")


@lru_cache(maxsize=4)
def codec(path: str) -> tuple[Callable[[list[str]], list[bytes]], Callable[[bytes], str]]:
    """(encode, decode) for a model file: texts to ids as little-endian unsigned 32-bit bytes, and back."""
    from sentencepiece import SentencePieceProcessor

    model, spec = rebuild(path)
    whole = lambda texts: _packed(model.encode_batch_fast(texts, add_special_tokens=False))
    encode, cut, prefix = whole, _cut_at(spec), " " * spec.normalizer_spec.add_dummy_prefix
    if cut:
        from tokenizers import normalizers

        inner, _ = rebuild(path)
        inner.normalizer = normalizers.Replace(" ", MARK)
        cache = WordCache(lambda words: _packed(inner.encode_batch_fast(words, add_special_tokens=False)))

        def encode(texts: list[str]) -> list[bytes]:
            parts = [cut.findall(prefix + t) if t else [] for t in texts]
            cache.learn(set().union(*parts))
            return [b"".join(map(cache.__getitem__, words)) for words in parts]

    kinds = type(spec.pieces[0])
    surface = [
        bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
        else b"" if p.type == kinds.CONTROL
        else spec.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN
        else p.piece.replace(MARK, " ").encode()
        for p in spec.pieces
    ]

    def decode(ids: bytes) -> str:
        text = b"".join(map(surface.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text.removeprefix(prefix) if prefix else text

    original = SentencePieceProcessor(model_file=path)
    for text, ids in zip(PROBES, encode(PROBES), strict=True):
        if np.frombuffer(ids, "<u4").tolist() != original.encode(text):
            raise ValueError(f"the rebuilt tokeniser disagrees with the model on {text!r}")
    return encode, decode


def encode_documents(
    docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_tokens, ids, round_trip): each text's ids, and whether decoding them gives the text back.

    `model` is the path of a SentencePiece model on every executor (by default
    `piece_bpe_32k.model` in the folder TOKENIZER_DIR). A null or empty text has no ids.
    A text that holds the space marker itself does not come back. One row per row given;
    other columns are ignored; an empty table gives an empty result.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = codec(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                texts = part.column(1).to_pylist()
                ids = encode(texts)
                sizes = np.array([len(x) // 4 for x in ids], "int64")
                flat = np.frombuffer(b"".join(ids), "<u4").astype("int32")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype("int32")), pa.array(flat)),
                        pa.array([decode(x) == t for x, t in zip(ids, texts, strict=True)]),
                    ],
                    names=["id", "n_tokens", "ids", "round_trip"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, n_tokens long, ids array<int>, round_trip boolean").withColumnRenamed(
        "id", id_col
    )
