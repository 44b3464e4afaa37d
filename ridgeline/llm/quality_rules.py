"""Quality rules learned as a decision list over statistics of the text.

A document is described by a few counts that Spark computes in place: its words, their
length, symbols, capitals, repeated lines and repeated phrases.  From labelled
documents, sequential covering learns an ordered list of rules.  Each rule is a
conjunction of thresholds: it grows by the condition with the highest gain until it
covers (almost) no good document, then loses the conditions that held-out rows do not
support.  Covered rows leave the table and the next rule begins.  The list becomes
one conditional expression that any Spark job can evaluate.

Learning reads the labelled rows as histograms, a few hundred rows a step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.lookups import without_ids
from ridgeline.sources.scratch import fresh_folder

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def measures() -> dict[str, Column]:
    """What rules compare: mostly shares, so that short and long texts are treated alike."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_share": F.col("n_capitals") / chars,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeat_words_share": F.col("n_repeat_words") / words,
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds at least twice.

    Windows are compared by 64-bit hashes.  Sorting them brings equal ones together, so
    a long text costs n log n; each repeated window then adds the words that the
    repeated one before it does not already cover.
    """
    windows = lambda w: F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    repeated = lambda s: F.sort_array(F.transform(F.filter(s, lambda x, j: (
        (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))), lambda x: x["i"]))
    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")))["n"]
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        _let(words, lambda w: _let(windows(w), lambda s: covered(repeated(s)))))


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, counts...) per document; a NULL text counts as empty.

    Words are runs without ASCII white space.  A repeated line holds a word and equals
    an earlier line of its text exactly.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_t"))
    split = given.select("doc_id", "_t", F.array_remove(F.split("_t", SPACES), "").alias("_w"))
    length = lambda c: F.length(c).cast("long")
    lines = F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return split.select(
        "doc_id", F.size("_w").cast("long").alias("n_words"), length(F.array_join("_w", "")).alias("word_chars"),
        (length("_t") - length(F.regexp_replace("_t", SYMBOLS, ""))).alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        _repeat_words(F.col("_w")).alias("n_repeat_words"),
        (length("_t") - length(F.regexp_replace("_t", r"\p{Lu}+", ""))).alias("n_capitals"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column()
    return held


def _thresholds(labelled: DataFrame, count: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of the good and of the bad rows, so that both tails are covered."""
    shares = [(i + 0.5) / count for i in range(count)]
    rows = labelled.groupBy("bad").agg(*[F.percentile_approx(m, shares, 2_000).alias(n) for n, m in measures().items()]).collect()
    return {n: sorted({float(q) for r in rows for q in (r[n] or [])}) for n in measures()}


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, quantiles: int = 24,
                min_precision: float = 0.95, min_covered: int = 10) -> list[Rule]:
    """Rules for ``bad`` rows, in order, from a table with doc_id, the text counts and ``bad``.

    A third of the rows, chosen by a hash of the id, is held out to prune and judge each
    rule: one is accepted when at least ``min_precision`` of the held-out rows that it
    covers are bad and it covers ``min_covered`` bad rows in all.  Rows with a NULL
    label are left out.  A table without bad rows gives no rules.
    """
    rows = labelled.where(F.col("bad").isNotNull())
    cuts = _thresholds(rows, quantiles)
    names = [n for n in cuts if cuts[n]]
    rules: list[Rule] = []
    if not names:
        return rules
    # Each value as the number of thresholds below it: a histogram then answers every comparison.
    binned = [F.struct(F.lit(i).alias("m"), F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda t: t < measures()[n])).alias("bin"))
              for i, n in enumerate(names)]
    table = rows.withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    while len(rules) < max_rules:
        rule: Rule = ()
        steps: list[tuple[float, float]] = []  # bad and good held-out rows after each condition
        total_bad = 0.0
        while len(rule) < max_conditions:
            left = table.where(_all(rule))
            for earlier in rules:
                left = left.where(~_all(earlier))
            counts = {}
            for r in left.select("bad", "held_out", F.explode(F.array(*binned)).alias("x")).groupBy(
                    "x", "bad", "held_out").count().collect():
                counts[r["x"]["m"], r["x"]["bin"], r["held_out"], r["bad"]] = r["count"]
            best = _best_condition(counts, names, cuts)
            if best is None:
                break
            gain, condition, covered = best
            rule, total_bad = (*rule, condition), covered[True, True] + covered[False, True]
            steps.append((covered[True, True], covered[True, False]))
            if covered[False, False] == 0:
                break
        # Prune from the end while the held-out rows are judged as well without the last condition.
        worth = lambda s: (s[0] - s[1]) / (s[0] + s[1]) if sum(s) else -1.0
        while len(rule) > 1 and worth(steps[-2]) >= worth(steps[-1]):
            rule, steps = rule[:-1], steps[:-1]
        if not rule or total_bad < min_covered or steps[-1][0] < min_precision * sum(steps[-1]) or not sum(steps[-1]):
            break
        rules.append(rule)
    return rules


def _best_condition(counts: dict, names: list[str], cuts: dict[str, list[float]]):
    """The threshold with the highest information gain on the growing rows, and what it covers."""
    best = None
    for m, name in enumerate(names):
        size = len(cuts[name])
        for above in (True, False):
            covered = {(h, b): 0 for h in (True, False) for b in (True, False)}
            whole = {k: sum(counts.get((m, i, *k), 0) for i in range(size + 1)) for k in covered}
            if not whole[False, True]:
                return None
            before = math.log2(whole[False, True] / (whole[False, True] + whole[False, False]))
            # value > t holds for the bins after t's place, value <= t for those up to it.
            for t in (range(size - 1, -1, -1) if above else range(size)):
                for k in covered:
                    covered[k] += counts.get((m, t + 1 if above else t, *k), 0)
                bad, good = covered[False, True], covered[False, False]
                if not bad or good == whole[False, False]:
                    continue
                gain = bad * (math.log2(bad / (bad + good)) - before)
                if gain > 0 and (best is None or gain > best[0]):
                    best = gain, Condition(name, above, cuts[name][t]), dict(covered)
    return best


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds for a row of counts; 0 for none."""
    chain = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        chain = chain.when(_all(rule), F.lit(i))
    return chain.otherwise(F.lit(0))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """(doc_id, counts..., base_failed, rule, kept) for every document.

    Two fixed rules come first: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of the words in repeated phrases.  The learned list, trained
    on the labelled documents that pass them, judges the rest.  Labels of unknown
    documents and NULL labels are ignored; without labels only the fixed rules hold.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "quality-counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # The counts are a few numbers per document; texts are read once and never shuffled.
    text_counts(docs, doc_id, text).withColumn("base_failed", failed).write.parquet(path)
    counts = spark.read.parquet(path)
    known = labels.select(F.col(doc_id).alias("doc_id"), (F.col(quality) == 0).alias("bad")).where("bad IS NOT NULL")
    labelled_path = fresh_folder(spark, "quality-labelled")
    counts.where("NOT base_failed").join(known, "doc_id").write.parquet(labelled_path)
    rules = learn_rules(spark.read.parquet(labelled_path))
    rule = F.when(F.col("base_failed"), F.lit(0)).otherwise(first_rule(rules))
    return counts.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)).select(
        F.col("doc_id").alias(doc_id), *COUNTS, "base_failed", "rule", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the rejected ones; a document with a NULL id stays."""
    return without_ids(docs, judge_quality(docs, labels, doc_id, **settings).where("NOT kept"), doc_id)
