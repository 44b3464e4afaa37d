"""Plain Python versions of the text operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def counts(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered), "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words)}


def contamination(docs: list[tuple], items: list[tuple], window: int = 13) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        words = BENCHMARK_WORD.findall(lower(text or ""))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(str(item))
    lengths = {len(w) for w in windows}
    found = {}
    for doc, text in docs:
        words, hit, names = BENCHMARK_WORD.findall(lower(text or "")), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    names |= own
                    hit |= set(range(i, i + n))
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        found[doc] = (len(words), len(hit), len(names), sha, bool(hit) and 20 * len(hit) >= len(words))
    return found


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(lower(text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar_groups(docs: list[tuple]) -> dict:
    """doc id -> (set size, smallest id reachable over links of similarity 0.8 or more)."""
    sets = [(i, shingles(t)) for i, t in docs]
    holders = defaultdict(set)
    for n, (_, s) in enumerate(sets):
        for x in s:
            holders[x].add(n)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, (_, s) in enumerate(sets):
        shared = Counter(b for x in s for b in holders[x] if b < a)
        for b, both in shared.items():
            if 100 * both >= 80 * (len(s) + len(sets[b][1]) - both):
                parent[root(a)] = root(b)
    smallest: dict[int, int] = {}
    for n, (i, _) in enumerate(sets):
        smallest[root(n)] = min(i, smallest.get(root(n), i))
    return {i: (len(s), smallest[root(n)]) for n, (i, s) in enumerate(sets)}


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least possible size of the largest of ``shards`` contiguous parts, trying every capacity in turn."""
    def needed(capacity: int) -> int:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used
    capacity = max(sizes)
    while needed(capacity) > shards:
        capacity += 1
    return capacity


def crc(data: bytes) -> int:
    return zlib.crc32(data)
