"""Byte-level tokenization of whole texts in Spark's Python workers, without repeated merges.

The tokenizer's split pattern always starts a new pre-token at a space that is
followed by a visible character, so a text cut at such spaces encodes to the same
ids as the whole.  Arrow finds the distinct pieces of a batch of texts.  Most are words
seen before, whose ids are looked up; only new ones go through the tokenizer's merges.

The tokenizer's JSON text travels to the workers in a broadcast variable (its size
is that of the vocabulary, not of the data), so workers open no files.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Pieces remembered per worker.  Frequent words are among the first ones seen, so the first ones stay.
MAX_PIECES = 400_000
MAX_PIECE_CHARS = 48

# Letters that all Unicode versions agree on.
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F"
# The split pattern's pre-tokens of such letters, digits, ASCII marks without the apostrophe (it may
# start a contraction) and single line ends; and END, which separates pieces.
END = "\0"
_PRE_TOKENS = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[!-&(-/:-@\[-`{{-~]+|(?<!\s)\n(?!\s)|{END}").findall

# Byte-level vocabularies write every byte as a visible character: the others follow from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_CHARS = "".join(chr(b if b in _VISIBLE else 0x100 + _HIDDEN.index(b)) for b in range(256))


def tokenizer_text(path: str) -> str:
    """The JSON definition of a tokenizer, read on Spark's driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(tokenizer_text(path))


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition; one is kept per worker and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _cuts_are_safe(definition: dict) -> bool:
    """True when cutting at spaces can't change ids: plain byte-level splitting, no normalizer."""
    pre = definition.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    added = definition.get("added_tokens") or []
    return (plain and not definition.get("normalizer") and not definition.get("truncation")
            and all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in added))


def _cut(texts: pa.Array) -> tuple[list[str], pa.Array, pa.Array]:
    """The texts cut before each space that a visible character follows.

    Returns pieces, the numbers of the pieces that make up all texts, and where each text starts in these.
    """
    words = pc.split_pattern(texts, " ")
    starts = words.offsets.to_numpy()
    coded = words.values.dictionary_encode()
    numbers = coded.indices.to_numpy().copy()
    pieces = pc.binary_join_element_wise("", coded.dictionary, " ").to_pylist()
    # A cut is certain only before a character that every definition of white space excludes.
    heads = pc.utf8_slice_codeunits(coded.dictionary, 0, 1).dictionary_encode()
    blank = np.array([not c or c.isspace() for c in heads.dictionary.to_pylist()], bool)[heads.indices.to_numpy()]
    first = np.zeros(len(numbers), bool)
    first[starts[:-1]] = True
    uncut = blank[numbers] & ~first
    at = np.flatnonzero(~uncut)
    sizes = np.diff(at, append=len(numbers))
    # Pieces with further spaces inside, and those that start a text, without a space before them.
    other = (sizes > 1) | first[at]
    at, sizes = at[other], sizes[other]
    others = ["".join([pieces[n] for n in numbers[i:i + size].tolist()])[int(first[i]):]
              for i, size in zip(at.tolist(), sizes.tolist())]
    places = {p: i for i, p in enumerate(dict.fromkeys(["", *others]), len(pieces))}
    numbers[at] = [places[p] for p in others]
    numbers[uncut] = places[""]
    return [*pieces, *places], pa.array(numbers), words.offsets


def _join(values: list[bytes], numbers: pa.Array, starts: pa.Array) -> list[bytes]:
    """For each run of ``numbers``, the values that they stand for, joined."""
    taken = pa.array(values, pa.large_binary()).take(numbers)
    return pc.binary_join(pa.ListArray.from_arrays(starts, taken), pa.scalar(b"", pa.large_binary())).to_pylist()


class PieceEncoder:
    """Encodes batches of whole texts to token ids (little-endian unsigned 32-bit bytes)."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        parsed = json.loads(definition)
        self.safe = _cuts_are_safe(parsed)
        # Texts that hold an added token's string are encoded whole.
        self.special = "|".join(re.escape(t["content"]) for t in parsed.get("added_tokens") or [])
        self.pieces: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, pieces: list[str], merge: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The ids of each piece; ``merge`` finds those of new pieces, which are remembered while there is room."""
        found = list(map(self.pieces.get, pieces))
        at = [i for i, ids in enumerate(found) if ids is None]
        new = [pieces[i] for i in at]
        merged = merge(new)
        for i, ids in zip(at, merged):
            found[i] = ids
        room = MAX_PIECES - len(self.pieces)
        if room > 0:
            self.pieces.update(islice((p for p in zip(new, merged) if len(p[0]) <= MAX_PIECE_CHARS), room))
        return found

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of single pre-tokens, straight from the tokenizer's model."""
        ids, ends = [], [0]
        for word in codecs.charmap_decode(END.join(words).encode(), "strict", _BYTE_CHARS)[0].split(_BYTE_CHARS[0]):
            ids += [token.id for token in self.model.tokenize(word)]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces.  Many consist of words and marks that other pieces have too."""
        if not pieces:
            return []
        text = END.join(pieces) + END
        if text.count(END) > len(pieces):
            text = "".join([p.replace(END, "") + END for p in pieces])
        coded = pa.array(_PRE_TOKENS(text), pa.string()).dictionary_encode()
        words, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        end = words.index(END)
        ends = np.flatnonzero(numbers == end)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        words[end], lengths[end] = "", 0
        found = _join(self._look_up(words, self._merge_words), coded.indices, pa.array(np.append(0, ends + 1), pa.int32()))
        # Pieces with other characters go through the tokenizer's own split pattern.
        covered = np.diff(np.cumsum(lengths[numbers])[ends], prepend=0)
        rest = np.flatnonzero(covered != np.fromiter(map(len, pieces), np.int64, len(pieces))).tolist()
        for i, ids in zip(rest, self._whole([pieces[i] for i in rest])):
            found[i] = ids
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        if not self.safe:
            return self._whole(texts.to_pylist())
        texts = texts.cast(pa.string())  # large strings too
        held = pc.match_substring_regex(texts, self.special) if self.special else pa.array([False] * len(texts))
        pieces, numbers, starts = _cut(pc.if_else(held, "", texts))
        encoded = _join(self._look_up(pieces, self._merge), numbers, starts)
        whole = np.flatnonzero(held).tolist()
        for i, ids in zip(whole, self._whole(texts.filter(held).to_pylist())):
            encoded[i] = ids
        return encoded


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks so that its known pieces serve them all."""
    return PieceEncoder(definition)
