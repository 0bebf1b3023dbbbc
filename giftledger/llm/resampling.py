"""Draws documents that resemble a target collection, by importance resampling.

Texts become counts of hashed features: runs of one to three words, in a fixed
number of buckets. A bucket's gain is the logarithm of how much more frequent it
is in the target than in the source. The sum of gains over a document, with
Gumbel noise added, ranks the documents; the highest are a sample without
replacement in proportion to the exponential of that sum.

Words of a whole batch are found at once: the texts are joined by a separator
that no word contains, one regular expression runs over the joined text, and each
word's document follows from its place. Runs that cross documents are masked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.words import text_slices
from giftledger.sources.tables import read_table, stage

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
SAMPLE_PERCENT = 5
SEED = 42

#: Digits, lower-case ASCII letters and every non-ASCII character, as UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"

# Text handled at a time in a task; longer documents are cut between words.
_PIECE_BYTES = 1 << 20


def _pieces(column: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Joined texts of at most about ``_PIECE_BYTES``, where each begins there, and its row."""
    for first, last, data, offsets in text_slices(column, _PIECE_BYTES):
        raw, rows = data.tobytes().lower(), np.arange(first, last)
        if len(raw) <= _PIECE_BYTES:
            texts = [raw[offsets[i]:offsets[i + 1]] for i in range(last - first)]
            yield _SEPARATOR.join(texts), offsets[:-1] + np.arange(len(texts)), rows
            continue
        begin = 0  # one long text
        while begin < len(raw):
            word = _WORD.match(raw, begin + _PIECE_BYTES)  # a word is never cut
            end = word.end() if word else begin + _PIECE_BYTES
            yield raw[begin:end], np.zeros(1, np.int64), rows
            begin = end


def features(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row and bucket of every feature of the texts in ``column``, and the row of every word.

    Yields piece by piece, so that memory is bounded whatever the length of a text.
    """
    before: list[bytes] = []  # the last words of the piece before, if its last text goes on
    before_row = -1
    for joined, begins, rows in _pieces(column):
        found = list(_WORD.finditer(joined))
        words = [m.group() for m in found]
        row = rows[np.searchsorted(begins, np.fromiter((m.start() for m in found), np.int64, len(found)), side="right") - 1]
        held = before if before_row == rows[0] else []
        words, row = held + words, np.append(np.full(len(held), rows[0]), row)
        spaced = [b" " + w for w in words]
        codes, ends = list(map(crc32, words)), np.arange(len(words)) >= len(held)
        feature_rows, feature_codes = [row[ends]], [np.array(codes, np.int64)[ends]]
        for width in range(2, LONGEST_RUN + 1):
            codes = list(map(crc32, spaced[width - 1:], codes))
            whole = (row[width - 1:] == row[:len(row) - width + 1]) & ends[width - 1:]
            feature_rows.append(row[width - 1:][whole])
            feature_codes.append(np.array(codes, np.int64)[whole])
        yield np.concatenate(feature_rows), np.concatenate(feature_codes) % buckets, row[ends]
        before, before_row = words[np.searchsorted(row, rows[-1]):][1 - LONGEST_RUN:], rows[-1]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in features(batch.column("text"), buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in ``target`` over that in ``source``."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of gains) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for row, bucket, word_row in features(batch.column("text"), len(gains)):
                # the gains of a batch stay far below 2**53, so the sums are exact
                for total, rows, weights in zip(sums, (word_row, row, row), (None, None, gains[bucket])):
                    total += np.bincount(rows, weights, batch.num_rows).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, sums)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: str, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise that depends on ``seed`` and the column ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("bigint")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3 … in the given order, without bringing them into one task.

    The sorted rows are written; a row's rank is its place in its file part plus the
    rows of the parts before. Only one count a part comes to the driver.
    """
    sorted_rows, _ = stage(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    sizes = sorted(sorted_rows.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    firsts = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before)], "_part bigint, _before bigint")
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_rows.withColumn("_part", part).join(F.broadcast(firsts), "_part")
            .withColumn("rank", F.col("_before") + place + 1).drop("_part", "_before", "_place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = SAMPLE_PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring texts like ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is NULL where a document was not drawn. NULL and
    empty texts have no features and a weight of 0. Of equal scores the smaller
    ``doc_id`` is drawn first; repeated rows are drawn one by one. A row without
    ``doc_id`` has no score and is never drawn. Empty tables are allowed, and other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored, _ = stage(with_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scored")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rows = (ranked(scored.where(eligible), F.desc("score"), F.asc("doc_id")).withColumn("rank", rank)
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint"))))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twentieth of all documents drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
