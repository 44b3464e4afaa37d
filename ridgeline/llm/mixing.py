"""Mixing documents to target weights when their domains are known only as probabilities.

A classifier trained on the labelled table gives every document a probability for each
domain.  The rates at which documents enter the mix then solve a least-squares
problem: nonnegative rates, as near to 1 as possible, whose expected tokens per domain
match the targets.  It is solved by projected gradient steps.  A step needs only one
number per domain from the whole corpus, so a rate is a short expression over the
document's own probabilities, and no state of any document is kept between steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices
from ridgeline.sources.scratch import fresh_folder

DOMAINS = ("clean", "low", "toxic")

# The classifier is fitted on this many labelled documents at most, on the words that tell most.
SAMPLE_DOCS = 20_000
WORDS = 600

MAX_STEPS = 25
TOLERANCE = 1e-3
RIDGE = 0.01


def domain_of_labels(quality: str = "quality", toxic: str = "toxic") -> Column:
    """The place in DOMAINS that a row of labels names; NULL when a label is missing."""
    return (F.when(F.col(toxic) == 1, 2).when(F.col(toxic).isNull() | F.col(quality).isNull(), None)
            .when(F.col(quality) == 0, 1).otherwise(0))


class DomainClassifier:
    """Softmax regression on the presence of telling words and on how varied the words are."""

    def __init__(self, words: list[bytes]):
        self.places = {w: i for i, w in enumerate(words)}
        self.weights = np.zeros((len(words) + 4, len(DOMAINS)))

    def features(self, text: bytes) -> tuple[list[int], int]:
        """Indices of the features that hold, and the number of words."""
        words = text.lower().split()
        distinct = set(words)
        found = [self.places[w] for w in self.places.keys() & distinct]
        n, varied = len(self.places), len(distinct) / max(1, len(words))
        return [*found, n, *[n + 1 + i for i, share in enumerate((0.1, 0.2, 0.35)) if varied < share]], len(words)

    def fit(self, rows: list[list[int]], domains: list[int], steps: int = 200, rate: float = 0.5) -> None:
        x = np.zeros((len(rows), len(self.weights)), np.float32)
        for i, row in enumerate(rows):
            x[i, row] = 1
        wanted = np.eye(len(DOMAINS), dtype=np.float32)[domains]
        self.weights = self.weights.astype(np.float32)
        # Adaptive steps: rare words learn as fast as frequent ones.
        seen = np.full(self.weights.shape, 1e-8, np.float32)
        for _ in range(steps):
            slope = x.T @ (self._softmax(x @ self.weights) - wanted) / len(rows) + 1e-6 * self.weights
            seen += slope ** 2
            self.weights -= rate * slope / np.sqrt(seen)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def probabilities(self, rows: list[list[int]]) -> np.ndarray:
        return self._softmax(np.array([self.weights[r].sum(axis=0) for r in rows]).reshape(-1, len(DOMAINS)))


def train_classifier(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DomainClassifier | None:
    """Fit the classifier on labelled documents; None when there are none with text."""
    spark = docs.sparkSession
    chosen = (labels.select(F.col(doc_id).alias("doc_id"), domain_of_labels().alias("domain"))
              .where("domain IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(
        F.length("text") > 0).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "domain")
    path = fresh_folder(spark, "mixing-sample")
    sample.write.parquet(path)
    sample = spark.read.parquet(path)
    totals = {r[0]: r[1] for r in sample.groupBy("domain").count().collect()}
    if not totals:
        return None
    words = sample.select("domain", F.explode(F.array_distinct(F.split(
        F.translate("text", ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+"))).alias("word"))
    held = [F.count(F.when(F.col("domain") == d, 1)).alias(f"d{d}") for d in range(len(DOMAINS))]
    counted = words.groupBy("word").agg(*held).where(" + ".join(f"d{d}" for d in range(len(DOMAINS))) + " >= 5")
    # For each domain, the words whose presence in it departs most from the other documents (in standard errors).
    n = sum(totals.values())
    telling: dict[str, None] = {}
    for d in (d for d in range(len(DOMAINS)) if totals.get(d) and totals[d] < n):
        every = sum((F.col(f"d{i}") for i in range(len(DOMAINS))), F.lit(0))
        expected = every * (totals[d] / n)
        excess = (F.col(f"d{d}") - expected) / F.sqrt(expected + 1)
        telling |= dict.fromkeys(r["word"] for r in counted.where("word <> ''").orderBy(F.desc(excess), "word")
                                 .limit(WORDS // len(DOMAINS)).select("word").collect())
    classifier = DomainClassifier([w.encode() for w in telling])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [classifier.features(t.encode())[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(rows, pa.list_(pa.int32()))], names=["domain", "found"])

    rows = sample.select("text", "domain").mapInArrow(features, "domain int, found array<int>").collect()
    classifier.fit([r["found"] for r in rows], [r["domain"] for r in rows])
    return classifier


def domain_probabilities(docs: DataFrame, classifier: DomainClassifier | None, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """(doc_id, tokens, p_<domain>...) per document; tokens are words.

    A NULL text counts as empty: no tokens.  Without a classifier all are clean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    given = docs.select(F.col(doc_id).alias("doc_id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    names = [f"p_{d}" for d in DOMAINS]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            if model:
                found, tokens = zip(*map(model.features, texts))
                p = model.probabilities(list(found))
            else:
                tokens, p = [len(t.split()) for t in texts], np.eye(len(DOMAINS))[[0] * len(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.int64()), *(pa.array(c, pa.float64()) for c in p.T.astype(np.float64))],
                                             names=["doc_id", "tokens", *names])

    return given.mapInArrow(judge, f"doc_id {kind}, tokens long, " + ", ".join(f"{n} double" for n in names))


def _wanted_chance(weights: dict[str, float]) -> Column:
    """The chance that a document belongs to a domain with a weight; 1 when all have one."""
    return F.lit(1.0) - sum((F.col(f"p_{d}") for d in DOMAINS if not weights.get(d)), F.lit(0.0))


def fit_rates(judged: DataFrame, targets: dict[str, float]) -> Column:
    """The rate of each row of ``judged`` as an expression, for wanted tokens per domain.

    Residuals are weighed by the inverse of the domains' own token products, in which a
    full step is nearly the unconstrained optimum; what the bound at 0 takes away, later
    steps make up.  A ridge of RIDGE of all tokens keeps a domain that hardly occurs from
    bending the rates of documents that may belong to it by a remote chance only.

    Domains without a target are unwanted: a document's rate starts from its chance to
    belong to none of them, however rare they are, and the steps adjust the others.

    Targets that no rates can reach, such as tokens of a domain that has none, give the nearest
    mix and a warning with the tokens reached.
    """
    names = [d for d in DOMAINS if targets.get(d)]
    p = [F.col(f"p_{d}") for d in names]
    size = len(p)
    rate = _wanted_chance(targets)
    if not p:
        return rate
    products = judged.agg(*[F.sum(F.col("tokens") * p[i] * p[j]) for i in range(size) for j in range(size)]).first()
    products = np.array([v or 0.0 for v in products]).reshape(size, size)
    inverse = np.linalg.inv(products + np.eye(size) * max(1.0, RIDGE * products.sum()))
    wanted = np.array([targets[d] for d in names])
    own = judged.agg(*[F.sum(F.col("tokens") * x) for x in p]).first()
    allowed = TOLERANCE * np.maximum(1.0, [v or 0.0 for v in own])
    for tried in range(MAX_STEPS + 1):
        reached = judged.agg(*[F.sum(rate * F.col("tokens") * x) for x in p]).first()
        residual = np.array([v or 0.0 for v in reached]) - wanted
        step = inverse @ residual
        if (np.abs(residual) <= allowed).all():
            break
        if np.abs(step).max() < TOLERANCE or tried == MAX_STEPS:
            mix = ", ".join(f"{d}: {r + w:.0f} of {w:.0f}" for d, r, w in zip(names, residual, wanted))
            warnings.warn(f"The mix misses its target tokens ({mix})", stacklevel=2)
            break
        rate = F.greatest(F.lit(0.0), rate - sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)))
    return rate


def mix_to_weights(docs: DataFrame, labels: DataFrame, weights: dict[str, float], tokens: float | None = None,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, tokens, p_<domain>..., rate, copies) for every document.

    ``weights`` are the domains' shares of the mix, and ``tokens`` its size; by default
    it uses all tokens expected of the domain with the largest weight.  A domain with a
    weight of 0 or none is unwanted.  ``copies`` rounds the rate up or down by a hash of the
    id, so that its mean is the rate.  Rows with equal ids are documents of their own, each
    with the rate of its text.
    """
    share = sum(weights.values())
    if share <= 0:
        raise ValueError("a mix needs a domain with a weight above 0")
    spark = docs.sparkSession
    path = fresh_folder(spark, "mixing-domains")
    domain_probabilities(docs, train_classifier(docs, labels, doc_id, text), doc_id, text).write.parquet(path)
    judged = spark.read.parquet(path)
    if tokens is None:
        main = max(DOMAINS, key=lambda d: weights.get(d, 0))
        tokens = (judged.agg(F.sum(F.col("tokens") * F.col(f"p_{main}"))).first()[0] or 0.0) * share / weights[main]
    rate = fit_rates(judged, {d: tokens * w / share for d, w in weights.items()})
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return judged.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + part).cast("int")).withColumnRenamed("doc_id", doc_id)
