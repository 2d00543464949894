"""Encode many texts with a tokeniser file, each distinct word once.

Most tokenisers cut a text into words and signs before they look anything up, so a text's
ids are its words' ids in a row. Words repeat far more than texts do: a worker keeps the
ids of the words it has met and encodes only new ones.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of tokenisers that cut contractions, runs of letters, single digits and
# runs of other signs apart, and the same pattern over lower-cased Latin text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[!-/:-@\[-`{-~]+")
NOT_LATIN = re.compile(r"[^ -~\nÀ-ÖØ-öø-ÿ]|<\|")  # or the start of a special token


def is_latin(text: str) -> bool:
    """Whether `LATIN_SPLIT` cuts the text as `SPLIT` does; for plain English without a search."""
    if text.isascii() and "<|" not in text and text.replace("\n", "").isprintable():
        return True
    return not NOT_LATIN.search(text)


class WordCache(dict):
    """The ids of each word as little-endian unsigned 32-bit bytes.

    When it holds over `most` words, the later half goes: frequent words were met first.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], most: int = 400_000):
        super().__init__()
        self.encode_words, self.most = encode_words, most

    def learn(self, words: set[str]) -> None:
        """Encode what is new among `words` in one call."""
        if len(self) > self.most:
            for w in list(self)[self.most // 2 :]:
                del self[w]
        new = [w for w in words if w not in self]  # set.difference would walk through the whole cache
        self.update(zip(new, self.encode_words(new), strict=True))


def _packed(encodings: list) -> list[bytes]:
    """The encodings' ids as bytes, through one array for all."""
    ids = [x.ids for x in encodings]
    ends = np.cumsum([4 * len(x) for x in ids]).tolist()
    flat = np.fromiter((i for x in ids for i in x), "<u4", ends[-1] // 4 if ends else 0).tobytes()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=4)
def text_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids (as bytes), without special tokens, for a tokenizers file.

    Latin texts go through the word cache if the file's tokeniser normalises and splits as
    `SPLIT` says; other texts, and those of other tokenisers, are encoded whole.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    whole = lambda texts: _packed(model.encode_batch_fast(texts, add_special_tokens=False))
    spec = json.loads(model.to_str())
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    if (
        kinds != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]
        or steps[0]["pattern"] != {"Regex": SPLIT}
    ):
        return whole
    bare = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": steps[1]}))
    cache = WordCache(lambda words: _packed(bare.encode_batch_fast(words, add_special_tokens=False)))

    def encode(texts: list[str]) -> list[bytes]:
        cut = [LATIN_SPLIT.findall(t.lower()) if is_latin(t) else None for t in texts]
        cache.learn(set().union(*filter(None, cut)))
        rest = iter(whole([t for t, words in zip(texts, cut, strict=True) if words is None]))
        return [next(rest) if words is None else b"".join(map(cache.__getitem__, words)) for words in cut]

    return encode
