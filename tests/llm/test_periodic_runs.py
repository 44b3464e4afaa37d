"""Periodic runs equal those of a direct search, on words made up for the tests."""

import random

import numpy as np
import pytest

from ridgeline.llm.periodic_runs import find_runs, periodic_runs


def direct_runs(words, min_length=24, min_periods=3):
    """Every run, by trying every period at every word."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(min_length, min_periods * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6, 50])
def test_runs_equal_a_direct_search(letters):
    rng = random.Random(letters)
    for _ in range(400):
        n = rng.randint(0, 160)
        words = [rng.randrange(letters) for _ in range(n)]
        for _ in range(rng.randint(0, 4) if n > 30 else 0):
            period, start = rng.randint(1, n // 4), rng.randrange(n - 10)
            for i in range(start, rng.randint(start, n)):
                words[i] = words[start + (i - start) % period]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == direct_runs(words)


def test_documents_keep_one_period(spark):
    long_text = " ".join(["start"] + ["a b  c\td"] * 50_000 + ["end"])
    rows = [(1, "x y " * 12 + "z"), (2, None), (3, " \n"), (4, long_text), (5, "a b " * 11), (5, "é " * 30),
            (6, " ".join(f"w{i}" for i in range(40)) + " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept out' as runs", "1 as words")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == [(1, [(0, 24, 2)], "x y z"), (2, [], ""), (3, [], ""), (4, [(1, 200_000, 4)], "start a b c d end"),
                     (5, [], "a b " * 10 + "a b"), (5, [(0, 30, 1)], "é"),
                     (6, [], " ".join(f"w{i}" for i in range(40)))]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_runs_that_blocks_cannot_find_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), min_periods=2)
