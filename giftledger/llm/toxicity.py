"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each is a logistic regression
on the words of a text and on the probabilities of the categories before it. In
training these probabilities come from models that have not seen the document
(out-of-fold predictions), so later models learn how far to trust them.

A text is described by the beginnings of its words (three to six letters, and
the whole word), which also covers words that only occur with varying endings.
Only features that clearly occur more often in documents of a category than in
others are used, so the many neutral words of a long text do not outweigh a few
telling ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.words import ALPHANUMERIC, LOWER, Words, find_words, text_slices, word_hashes
from giftledger.sources.tables import read_table, stage

# Labelled documents the chain is trained on.
TRAINING_DOCS = 6_000
# Features kept for each category at most, the documents each must occur in, and the least
# log-likelihood gain from telling documents of the category apart.
FEATURES = 400
LEAST_DOCS = 4
LEAST_GAIN = 9.0
FOLDS = 5
THRESHOLD = 0.5

_PREFIXES = (3, 4, 5, 6)
# Keeps equal features of different texts apart.
_APART = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Chain:
    """One model per category: a weight for each feature and each earlier category, and an offset."""

    categories: list[str]
    features: np.ndarray  # sorted feature hashes
    weights: list[np.ndarray]
    offsets: list[float]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of 0/1 features."""
        out = np.zeros((len(present), len(self.categories)))
        for k, (w, b) in enumerate(zip(self.weights, self.offsets)):
            out[:, k] = _sigmoid(present @ w[:present.shape[1]] + out[:, :k] @ w[present.shape[1]:] + b)
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of consecutive texts, and the text each belongs to (repeats included)."""
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    doc = words.document_of(np.arange(len(words.starts)))
    hashes, docs = [word_hashes(data, words)], [doc]
    for n in _PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > n)
        part = Words(words.starts[long], words.starts[long] + n, words.bounds)
        hashes.append(word_hashes(data, part) + np.uint64(n))
        docs.append(doc[long])
    return np.concatenate(hashes), np.concatenate(docs)


def _present(features: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature number) pairs of the chosen features that occur, each once."""
    h, doc = text_features(data, offsets)
    # a small table of hash endings spares most words the search
    table = np.zeros(1 << 16, dtype=bool)
    table[features & np.uint64(0xFFFF)] = True
    some = np.flatnonzero(table[h & np.uint64(0xFFFF)])
    slot = np.minimum(np.searchsorted(features, h[some]), len(features) - 1)
    hit = features[slot] == h[some]
    pairs = np.unique(doc[some][hit] * len(features) + slot[hit])
    return pairs // len(features), pairs % len(features)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient descent."""
    y = y.astype(x.dtype)
    w = np.zeros(x.shape[1] + 1, x.dtype)
    ahead, momentum = w.copy(), 1.0
    x1 = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    # a bound on the curvature from a few power iterations
    v = np.ones(x1.shape[1], x.dtype)
    for _ in range(15):
        v = x1.T @ (x1 @ (v / np.linalg.norm(v)))
    step = x.dtype.type(1 / (0.3 * np.linalg.norm(v) + penalty))
    for _ in range(150):
        slope = x1.T @ (_sigmoid(x1 @ ahead) - y)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - step * slope
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + x.dtype.type((momentum - 1) / following) * (new - w)
        w, momentum = new, following
    return w[:-1], float(w[-1])


def _out_of_fold(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    fold = np.arange(len(y)) % FOLDS
    out = np.zeros(len(y))
    for k in range(FOLDS):
        w, b = _fit(x[fold != k], y[fold != k])
        out[fold == k] = _sigmoid(x[fold == k] @ w + b)
    return out


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], limit: int = TRAINING_DOCS) -> Chain | None:
    """Train a chain on up to ``limit`` documents that have all labels.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order of
    the chain. Labels that are NULL or contradict each other for one document
    are not used. Returns None when nothing is labelled.
    """
    known = labels.where(" AND ".join(f"{c} IN (0, 1)" for c in categories)).groupBy("doc_id").agg(
        *[F.min(c).cast("double").alias(c) for c in categories], F.countDistinct(*categories).alias("same"))
    known = known.where("same = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).drop("same")
    sample, _ = stage(docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = np.stack([batch.column(c).to_numpy() for c in categories], axis=1)
            for first, _, data, offsets in text_slices(batch.column("text")):
                h, doc = text_features(data, offsets)
                once = np.unique(h + doc.astype(np.uint64) * _APART, return_index=True)[1]
                features, which, n = np.unique(h[once], return_inverse=True, return_counts=True)
                positive = np.stack([np.bincount(which, y[first + doc[once], k], len(features))
                                     for k in range(len(categories))], axis=1)
                yield pa.record_batch([pa.array(features.view(np.int64)), pa.array(n.astype(np.float64)),
                                       *(pa.array(np.ascontiguousarray(c)) for c in positive.T)], ["feature", "n", *categories])

    counts, _ = stage(sample.mapInArrow(count, "feature bigint, n double, " + ", ".join(f"{c} double" for c in categories))
                      .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *categories)])
                      .where(F.col("n") >= LEAST_DOCS), "features")
    total = sample.agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not total["n"]:
        return None
    chosen: set[int] = set()
    for c in categories:
        # log-likelihood ratio of occurring with and without the category
        share, rest = F.col(c) / max(total[c], 1), (F.col("n") - F.col(c)) / max(total["n"] - total[c], 1)
        both = F.col("n") / total["n"]
        gain = (F.col(c) * F.log((share + 1e-9) / both) + (F.col("n") - F.col(c)) * F.log((rest + 1e-9) / both))
        best = counts.where((share > rest) & (gain >= LEAST_GAIN)).orderBy(gain.desc(), "feature").limit(FEATURES)
        chosen |= {r["feature"] for r in best.select("feature").collect()}
    if not chosen:
        return None
    features = np.sort(np.array(list(chosen), dtype=np.int64).view(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: list[bytes] = []
            for first, last, data, offsets in text_slices(batch.column("text")):
                doc, feature = _present(features, data, offsets)
                own += [feature[doc == d].astype(np.uint16).tobytes() for d in range(last - first)]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", *categories)), pa.array(own, pa.binary())],
                                  ["doc_id", *categories, "features"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(describe, f"doc_id {kind}, " + ", ".join(f"{c} double" for c in categories) +
                                    ", features binary").collect(), key=lambda r: (r["doc_id"], r["features"]))
    x = np.zeros((len(rows), len(features)), dtype=np.float32)
    for i, r in enumerate(rows):
        x[i, np.frombuffer(r["features"], np.uint16)] = 1
    weights, biases = [], []
    for c in categories:
        y = np.array([r[c] for r in rows])
        w, b = _fit(x, y)
        weights.append(w)
        biases.append(b)
        if c != categories[-1]:
            x = np.hstack([x, _out_of_fold(x, y).astype(np.float32)[:, None]])
    return Chain(list(categories), features, weights, biases)


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category, for every row from its whole text.

    NULL and empty texts get the probabilities of a text without any feature.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, len(chain.categories)))]
            for first, last, data, offsets in text_slices(batch.column("text")):
                doc, feature = _present(chain.features, data, offsets)
                present = np.zeros((last - first, len(chain.features)), dtype=np.float32)
                present[doc, feature] = 1
                parts.append(chain.probabilities(present))
            p = np.concatenate(parts)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(np.ascontiguousarray(c)) for c in p.T)],
                                  ["doc_id", *chain.categories])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} double" for c in chain.categories))


def _trained(docs: DataFrame, labels: DataFrame) -> Chain | None:
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    return train_chain(docs, known, ["low_quality", "toxicity"])


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``low_quality`` and ``toxicity`` (probabilities) and ``toxic`` of every row of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic``. Without
    usable labels all probabilities are NULL and nothing is toxic.
    """
    chain = _trained(docs, labels)
    if chain is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("low_quality"), none.alias("toxicity"), F.lit(False).alias("toxic"))
    return score(docs, chain).withColumn("toxic", F.col("toxicity") >= threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text is not found toxic, with all their columns."""
    columns = docs.columns
    chain = _trained(docs, labels)
    if chain is None:
        return docs
    judged = score(docs.select(F.struct(*columns).alias("doc_id"), "text"), chain)
    return judged.where(F.col("toxicity") < threshold).select(*[F.col("doc_id").getField(c).alias(c) for c in columns])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Low quality, then toxicity, of every document, with the verdict on toxicity."""
    return judge(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
