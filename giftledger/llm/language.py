"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over
the bytes of a window, each filter's strongest response is kept (max pooling),
and a softmax layer turns these responses into language probabilities. A text's
probabilities are the mean over its windows, weighted by their characters.

Inputs are single bytes, so a filter is a table with one weight for each byte
value and position, and applying it is a lookup for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.words import text_slices
from giftledger.sources.tables import read_table

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
UNDETERMINED = "und"

# Labelled texts that the network is trained on, and the windows taken from them.
TRAINING_TEXTS = 2_000
TRAINING_WINDOWS = 8_000

_BATCH_WINDOWS = 512


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]  # one for each width: (width, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pooled responses of all filters, and the byte position of each maximum."""
        best, where = [], []
        for f in self.filters:
            n = windows.shape[1] - len(f) + 1
            r = f[0][windows[:, :n]]
            for j in range(1, len(f)):
                r += f[j][windows[:, j:j + n]]
            at = r.argmax(axis=1)
            best.append(np.take_along_axis(r, at[:, None], axis=1)[:, 0])
            where.append(at)
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1)

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """``responses`` without positions, with pairs of byte tables merged for speed."""
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        best = []
        for f, tables in zip(self.filters, self._pair_tables()):
            n = windows.shape[1] - len(f) + 1
            r = tables[0][pairs[:, :n]]
            for j, table in enumerate(tables[1:], 1):
                r += table[pairs[:, 2 * j:2 * j + n]] if len(table) > 256 else table[windows[:, 2 * j:2 * j + n]]
            best.append(r.max(axis=1))
        return np.concatenate(best, axis=1) + self.bias

    def _pair_tables(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_tables"):
            self._tables = [[(f[j][:, None] + f[j + 1][None]).reshape(-1, f.shape[2]) if j + 1 < len(f) else f[j]
                             for j in range(0, len(f), 2)] for f in self.filters]
        return self._tables

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights + self.offsets
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def window_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows: start, text and length in bytes of each window."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW_BYTES)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[text] + nth * WINDOW_BYTES
    return start, text, np.minimum(offsets[text + 1] - start, WINDOW_BYTES)


def read_windows(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of some windows, zero-padded. Takes several times their size in memory."""
    steps = np.arange(WINDOW_BYTES)
    found = data[np.minimum(start[:, None] + steps, len(data) - 1)]
    found[steps >= length[:, None]] = 0
    return found


def train(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.01) -> Network:
    """Train on labelled texts, with Adam on the cross-entropy of single windows."""
    rng = np.random.default_rng(7)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    encoded = [x.encode() for x in texts]
    start, text, length = window_places(np.cumsum([0, *map(len, encoded)]))
    target = label[text]
    # as many windows of each language, so that frequent ones are not preferred
    longest = np.array([length[target == k].max(initial=0) for k in range(len(names))])
    draw = rng.permutation(np.flatnonzero(length >= np.minimum(32, longest[target])))
    each = TRAINING_WINDOWS // len(names)
    draw = np.concatenate([np.resize(own, each) for k in range(len(names)) if len(own := draw[target[draw] == k])])
    used, draw = np.unique(draw, return_inverse=True)
    windows = read_windows(np.frombuffer(b"".join(encoded), np.uint8), start[used], length[used])
    target = target[used]
    total = FILTERS * len(WIDTHS)
    net = Network(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(total, np.float32), rng.normal(0, 0.3, (total, len(names))).astype(np.float32),
                  np.zeros(len(names), np.float32))
    values = [*net.filters, net.bias, net.weights, net.offsets]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(draw), max(1, len(draw) // 64)):
            x, y = windows[rows], target[rows]
            pooled, where = net.responses(x)
            error = net.probabilities(pooled)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = error @ net.weights.T * (pooled > 0)
            slopes = [np.zeros_like(f) for f in net.filters]
            for k, slope in enumerate(slopes):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(slope)):  # only the bytes under a maximum have a share in the error
                    hit = np.take_along_axis(x, where[:, own] + j, axis=1)
                    np.add.at(slope[j], (hit, np.arange(FILTERS)), back[:, own])
            step += 1
            slopes += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def training_texts(docs: DataFrame, limit: int = TRAINING_TEXTS) -> list[tuple[str, str]]:
    """A bounded sample of whole texts with their languages, the same for the same rows.

    Rows are first thinned by a hash to about twice ``limit``, so that the driver
    never gets ``limit`` texts from every partition.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    share = 2 * limit / max(1, labelled.count())
    draw = F.xxhash64("doc_id", "text")
    if share < 1:
        labelled = labelled.where(draw < int(share * 2**64) - 2**63)
    rows = labelled.where(F.col("text").rlike(r"\p{L}")).select("text", "lang", draw.alias("draw"))
    return [(r.text, r.lang) for r in rows.orderBy("draw", "text", "lang").limit(limit).collect()]


def predict(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row, from its whole text.

    A text that is NULL or has no letter gets ``und`` with score 0, and so does
    every text when there was nothing to train on (``net`` is None).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column("text")):
                start, text, length = window_places(offsets)
                total = np.zeros((last - first, len(net.languages)))
                for i in range(0, len(start), _BATCH_WINDOWS):  # a long text is never expanded at once
                    part = slice(i, i + _BATCH_WINDOWS)
                    windows = read_windows(data, start[part], length[part])
                    characters = ((windows != 0) & (windows & 0xC0 != 0x80)).sum(axis=1)
                    p = net.probabilities(net.pooled(windows))
                    np.add.at(total, text[part], p * characters[:, None])
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                top = total.argmax(axis=1)
                for d, ok in enumerate(lettered[first:last]):
                    names.append(net.languages[top[d]] if ok else UNDETERMINED)
                    scores.append(min(1.0, float(total[d, top[d]])) if ok else 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    if net is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    texts = training_texts(docs.where(~held_out))
    found = predict(docs, train(*map(list, zip(*texts))) if texts else None)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
