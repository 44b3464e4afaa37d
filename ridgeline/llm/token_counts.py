"""Token counts of whole texts with a whole-token shortcut.

Spark's driver proves once, from the vocabulary alone, which of its strings encode to
exactly one token.  A word of a text that is one of those strings counts as one
without any merging; only the other pieces go through the tokenizer's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices
from ridgeline.llm.tokenizing import MAX_PIECE_CHARS, PieceEncoder, load_tokenizer, tokenizer_text

# A cut is certain only before a character that every definition of white space excludes.
_CUT = re.compile(r" (?=\S)")
_NO_CUT = re.compile(r" (?!\S)")

# Counts remembered per worker.
MAX_COUNTS = 150_000


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that, encoded alone, give exactly one token."""
    tokenizer = load_tokenizer(definition)
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                     skip_special_tokens=True)
    strings = sorted({s for s in strings if s})
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


def forget(known: dict, new: dict) -> None:
    """Take new pieces out again when there is no room for them; long ones always go."""
    for piece in (new if len(known) > MAX_COUNTS else [p for p in new if len(p) > MAX_PIECE_CHARS]):
        del known[piece]


class PieceCounter(PieceEncoder):
    """Counts tokens piece by piece; ``whole`` pieces need no merges."""

    def __init__(self, definition: str, whole: tuple[str, ...]):
        super().__init__(definition)
        self.counts = dict.fromkeys(whole, 1)
        self.held = re.compile(self.special) if self.special else None

    def split(self, text: str) -> list[str]:
        if not self.safe or (self.held and self.held.search(text)):
            return [text]
        if _NO_CUT.search(text):
            first, *rest = _CUT.split(text)
        else:
            first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def count(self, texts: list[str]) -> list[int]:
        split = [self.split(t) for t in texts]
        new = list(set().union(*split).difference(self.counts))
        merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = dict(zip(new, map(len, merged)))
        self.counts.update(found)
        totals = [sum(map(self.counts.__getitem__, s)) for s in split]
        forget(self.counts, found)
        return totals


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 n_bytes: str = "n_bytes", n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` without its text, plus its UTF-8 bytes and its number of tokens.

    A NULL text counts as empty: 0 bytes and 0 tokens.  Input columns named like the
    two new ones are replaced.  No special tokens are added; their strings inside a
    text are handled as the tokenizer does by default.  One pass without a shuffle.
    """
    spark = docs.sparkSession
    definition = tokenizer_text(tokenizer_path)
    shared = spark.sparkContext.broadcast((definition, tuple(whole_tokens(definition))))
    kept = [c for c in docs.columns if c not in (text, n_bytes, n_tokens)]
    given = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = docs.select(*kept, F.lit(0).cast("long").alias(n_bytes), F.lit(0).cast("long").alias(n_tokens)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in slices(batches, "_text"):
            texts = batch.column("_text")
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sizes, counts],
                                             names=[*kept, n_bytes, n_tokens])

    return given.mapInArrow(count, schema)
