"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. Two texts are linked when their fingerprints differ in at most
``radius`` bits. Links are found with ``2 ** (radius + 1) - 1`` hash tables:
every bit is given a non-zero code of ``radius + 1`` bits, and table ``v`` keeps
the bits whose code has an odd overlap with ``v``. At most ``radius`` codes never
span the whole code space, so for any pair within the radius some ``v`` overlaps
all differing bits evenly: that table keeps none of them and the pair meets
there. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.words import text_slices
from giftledger.operators.components import connected_components
from giftledger.sources.tables import broadcast_if_small, read_table, stage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3

# Up to so many removed ids (16 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

# A bucket up to this size is compared at once with its neighbours in the sorted order.
_SMALL_BUCKET = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        words = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        words = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.zeros(batch.num_rows, dtype=np.uint64)
            for first, _, data, offsets in text_slices(batch.column("text")):
                raw = data.tobytes()
                for i in range(len(offsets) - 1):
                    prints[first + i] = fingerprint(raw[offsets[i]:offsets[i + 1]], shingle_words)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                  ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks of which at least one misses any given ``radius`` bits."""
    codes = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((1 + i % codes) & v).bit_count() % 2)
            for v in range(1, codes + 1)]


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each of ``n`` nodes under the edges ``a``-``b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _flood(prints: np.ndarray, radius: int) -> np.ndarray:
    """``_components`` of one large bucket: each print is compared only with those not yet reached."""
    label, rest = np.arange(len(prints)), np.arange(len(prints))
    while rest.size:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and rest.size:
            near = np.bitwise_count(prints[rest] ^ prints[queue.pop()]) <= radius
            found, rest = rest[near], rest[~near]
            label[found] = root
            queue.extend(found)
    return label


def link_buckets(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join, within each run of equal ``keys``, all prints linked there.

    Each print has at most one edge per bucket, to the first print of its
    component, however many copies the bucket holds.
    """
    n = len(keys)
    new = np.ones(n, dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    bucket_size = np.repeat(size, size)
    left, right = [], []
    for lag in range(1, min(_SMALL_BUCKET, int(size.max(initial=1)))):
        i = np.flatnonzero((keys[lag:] == keys[:-lag]) & (bucket_size[lag:] <= _SMALL_BUCKET))
        i = i[np.bitwise_count(prints[i] ^ prints[i + lag]) <= radius]
        left.append(i)
        right.append(i + lag)
    none = np.zeros(0, dtype=np.int64)
    label = _components(n, np.concatenate([none, *left]), np.concatenate([none, *right]))
    for k in np.flatnonzero(size > _SMALL_BUCKET):
        span = slice(first[k], first[k] + size[k])
        label[span] = first[k] + _flood(prints[span], radius)
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    masks = covering_masks(radius)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    tables = F.array(*[F.struct(F.lit(t).alias("table_no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                       for t, m in enumerate(signed)])
    entries = (prints.select("fingerprint", F.explode(tables).alias("t"))
               .select(F.col("t.table_no").alias("table_no"), F.col("t.key").alias("key"), "fingerprint")
               .repartition("table_no", "key").sortWithinPartitions("table_no", "key"))

    def links(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(parts, axis=1)
        changes = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
        a, b = link_buckets(np.append(0, np.cumsum(changes)), rows[2].view(np.uint64), radius)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # whole buckets so far, and the last one as far as it came
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            last = rows[:2, -1:]
            begins = int(np.flatnonzero(np.any(rows[:2] != last, axis=0)).max(initial=-1)) + 1
            if begins or (held and np.any(held[-1][:2, -1:] != last)):
                yield links([*held, rows[:, :begins]])
                held = []
            held.append(rows[:, begins:])
        if held:
            yield links(held)

    return entries.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose texts are linked, directly or through other texts.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest ``doc_id`` of the group; a document
    without near-duplicates is its own group. Texts that are NULL or have no
    words have fingerprint 0 and are linked like any other. Repeated rows give
    repeated result rows of one group; a row without ``doc_id`` joins the group
    of its text. An empty table gives an empty result, and other columns are
    ignored.
    """
    prints, _ = stage(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct, _ = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    found = connected_components(near_links(distinct, radius))
    groups = (distinct.join(found, distinct.fingerprint == found.node, "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-duplicate group.

    Where a ``doc_id`` repeats, its texts are told apart: each text is judged in its own
    group, and of rows with the same id and text one stays. Rows without
    ``doc_id`` stay.
    """
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        groups = near_duplicates(docs, shingle_words, radius)
        extra = groups.where("doc_id != component_id").select("doc_id").distinct()
        return docs.join(broadcast_if_small(extra, BROADCAST_IDS), "doc_id", "left_anti")
    text = "_text"
    while text in docs.columns:
        text += "_"
    named = docs.withColumn(text, F.xxhash64("text"))
    known = named.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", text])
    groups = near_duplicates(known.select(F.struct("doc_id", text).alias("doc_id"), "text"), shingle_words, radius)
    extra = groups.where("doc_id != component_id").select("doc_id.*")
    kept = known.join(broadcast_if_small(extra, BROADCAST_IDS), ["doc_id", text], "left_anti")
    return kept.unionByName(named.where("doc_id IS NULL")).select(docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
