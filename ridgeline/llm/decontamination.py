"""Removal of documents that contain benchmark passages, by suffix arrays over the training text.

The training text is cut into shards of whole documents.  Each shard sorts the
suffixes of its word sequence; every suffix of every benchmark item is then looked up
by binary search.  A match shorter than the window does not count, so suffixes are
compared by their first ``window`` words, and a longer match is a run of suffixes that
advance together in the text and in one item.  Suffixes that reach a word unknown to the
benchmark before that can match nothing and are left out of the array.

The training text is never shuffled.  A benchmark goes to all workers if its measured size
is within a bound; a larger one is cut into parts within it, and the text is read once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices
from ridgeline.llm.lookups import without_ids
from ridgeline.sources.scratch import fresh_folder

# Benchmark text sent to the workers at once, and text in one block that a worker searches for.
ROUND_BYTES = 16_000_000
BLOCK_BYTES = 8_000_000

# ASCII letters in lower case and digits stay, as do all bytes of other scripts; the rest separates words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _keys(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word numbers from each start as one byte string that sorts like the sequence."""
    rows = ids[starts[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


class BenchmarkBlock:
    """The words of some benchmark items, and the suffixes to look up, by compared length."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.numbers: dict[bytes, int] = {}
        self.item_ids: list[str] = []
        suffixes: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item_id, text in sorted(items):
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
            length = min(window, len(ids))
            keys = _keys(ids, np.arange(len(ids) - length + 1), length)
            suffixes.setdefault(length, []).append((keys, len(self.item_ids)))
            self.item_ids.append(item_id)
        self.suffixes = {n: (np.concatenate([k for k, _ in found]),
                             np.repeat([i for _, i in found], [len(k) for k, _ in found]),
                             np.concatenate([np.arange(len(k)) for k, _ in found]))
                         for n, found in suffixes.items()}

    def matches(self, words: list[bytes], ends: np.ndarray) -> Iterator[tuple[np.ndarray, int, int, int]]:
        """(positions, item number, place in the item, length) of all windows in a shard whose documents end at ``ends``."""
        ids = np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))
        # Known words in a row from each position on, within its document.
        stops = np.union1d(np.flatnonzero(ids == 0), ends)
        at = np.arange(len(ids))
        reach = np.where(ids > 0, stops[np.searchsorted(stops, at, "right") % max(1, len(stops))] - at, 0) if len(ids) else at
        for length, (queries, owners, places) in self.suffixes.items():
            starts = np.flatnonzero(reach >= length)
            if not len(starts):
                continue
            keys = _keys(ids, starts, length)
            order = np.argsort(keys, kind="stable")
            array, starts = keys[order], starts[order]
            low, high = np.searchsorted(array, queries, "left"), np.searchsorted(array, queries, "right")
            for q in np.flatnonzero(high > low):
                yield starts[low[q]:high[q]], int(owners[q]), int(places[q]), length


def longest_matches(found: list[tuple[np.ndarray, int, int, int]], ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, length, position, item number): each document's longest match of one item, the first of equals."""
    counts = [len(starts) for starts, *_ in found]
    starts = np.concatenate([f[0] for f in found])
    owners, places, lengths = (np.repeat([f[i] for f in found], counts) for i in (1, 2, 3))
    shift = starts - places
    order = np.lexsort((starts, shift, owners))
    starts, owners, lengths, shift = starts[order], owners[order], lengths[order], shift[order]
    opens = np.flatnonzero(np.concatenate((
        [True], (np.diff(starts) != 1) | (np.diff(shift) != 0) | (np.diff(owners) != 0))))
    size = np.diff(np.append(opens, len(starts))) + lengths[opens] - 1
    starts, owners = starts[opens], owners[opens]
    docs = np.searchsorted(ends, starts, "right")
    best = np.lexsort((owners, starts, -size, docs))
    best = best[np.unique(docs[best], return_index=True)[1]]
    return zip(docs[best].tolist(), size[best].tolist(), starts[best].tolist(), owners[best].tolist())


@lru_cache(maxsize=2)
def _block(items: tuple[tuple[str, bytes], ...], window: int) -> BenchmarkBlock:
    return BenchmarkBlock(items, window)


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items in blocks of about BLOCK_BYTES; an item without text is left out."""
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.encode(F.col(text), "UTF-8"))
    block, held = [], 0
    for name, value in items.toLocalIterator():
        block.append((name, bytes(value)))
        held += len(value)
        if held >= BLOCK_BYTES:
            yield tuple(block)
            block, held = [], 0
    if block:
        yield tuple(block)


_SPANS = "array<struct<start:long,end:long>>"
_LONGEST = "struct<length:long,start:long,item:string>"


def _search(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """(doc_id, content, n_words, spans, items, longest) per row (doc_id, text) of ``docs``, for (item_id, text) rows."""
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in benchmark_blocks(benchmark, "item_id", "text")]
    given = docs.select("doc_id", F.xxhash64("text").alias("content"), F.encode("text", "UTF-8").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            split = [words_of(t) for t in batch.column("text").to_pylist()]
            counts = np.array([len(w) for w in split], np.int64)
            ends = np.cumsum(counts)
            words = list(chain.from_iterable(split))
            marks = np.zeros(len(words) + 1, np.int64)  # +1 where a window opens, -1 after its end
            items: list[set[str]] = [set() for _ in split]
            longest: list[tuple | None] = [None] * len(split)
            for shared in blocks:
                known = _block(shared.value, window)
                found = list(known.matches(words, ends))
                for starts, owner, _, length in found:
                    np.add.at(marks, starts, 1)
                    np.add.at(marks, starts + length, -1)
                    for d in np.unique(np.searchsorted(ends, starts, "right")):
                        items[d].add(known.item_ids[owner])
                for d, size, start, owner in longest_matches(found, ends) if found else ():
                    match = (-size, start - int(ends[d] - counts[d]), known.item_ids[owner])
                    longest[d] = min(longest[d] or match, match)
            hit = np.cumsum(marks)[:-1] > 0
            spans = []
            for end, count in zip(ends.tolist(), counts.tolist()):
                edges = np.flatnonzero(np.diff(hit[end - count:end].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("content"), pa.array(counts),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                pa.array([m and {"length": -m[0], "start": m[1], "item": m[2]} for m in longest],
                         pa.struct([("length", pa.int64()), ("start", pa.int64()), ("item", pa.string())]))],
                names=["doc_id", "content", "n_words", "spans", "items", "longest"])

    return given.mapInArrow(search, f"doc_id {kind}, content long, n_words long, spans {_SPANS}, items array<string>, longest {_LONGEST}")


def _united(spans: Column) -> Column:
    """Spans in order, those that overlap or touch as one."""
    last = lambda done: F.try_element_at(done, F.lit(-1))
    longer = lambda done, s: F.struct(last(done)["start"], F.greatest(last(done)["end"], s["end"])).cast("struct<start:long,end:long>")
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= last(done)["end"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer(done, s))))
        .otherwise(F.concat(done, F.array(s))))


def _search_in_rounds(docs: DataFrame, benchmark: DataFrame, window: int, rounds: int) -> DataFrame:
    """What ``_search`` returns, with the benchmark in ``rounds`` parts; only matches are shuffled, never texts."""
    path = fresh_folder(docs.sparkSession, "benchmark-rounds")
    for i in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i)
        _search(docs, part, window).write.mode("append").parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # Rows with the same id and text have the same matches: they are merged as one and then repeated.
    best = F.min(F.when(F.col("longest").isNotNull(), F.struct((-F.col("longest.length")).alias("less"), "longest.start", "longest.item")))
    merged = found.groupBy("doc_id", "content", "n_words").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        best.alias("best"), (F.count(F.lit(1)) / rounds).cast("int").alias("copies"))
    longest = F.when(F.col("best").isNotNull(), F.struct((-F.col("best.less")).alias("length"), "best.start", "best.item"))
    return merged.select("doc_id", "n_words", _united(F.col("spans")).alias("spans"), "items", longest.alias("longest"),
                         F.explode(F.sequence(F.lit(1), F.col("copies"))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05,
                       doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", round_bytes: int = ROUND_BYTES) -> DataFrame:
    """One row per document: words, words inside benchmark windows, items found and the longest match.

    Words are runs of letters and digits, ASCII letters in lower case.  A window is
    ``window`` consecutive words of an item, or all words of a shorter one.  A
    document is ``contaminated`` when hit words make up at least ``share`` of it.
    A NULL text has no words.  ``spans`` lists the matched passages as [first word,
    last word + 1).  ``longest`` is the longest stretch that the document shares word for
    word with one item: its length, first word and item; NULL without a match.  Items
    with equal ids count as one.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    rounds = -(-size // round_bytes)
    found = _search(given, items, window) if rounds <= 1 else _search_in_rounds(given, items, window, rounds)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    part = Fraction(str(share))
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * part.denominator >= F.col("n_words") * part.numerator)).alias("contaminated"),
        "longest", "spans")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are.

    A document with a NULL id stays.
    """
    doc_id = settings.get("doc_id", "doc_id")
    found = find_contamination(docs, benchmark, **settings).where("contaminated").select(F.col("doc_id").alias(doc_id))
    return without_ids(docs, found, doc_id)
