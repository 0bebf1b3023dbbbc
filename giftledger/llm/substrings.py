"""Removal of word sequences that occur earlier in the corpus, found by fixed-block anchors.

A repeat of at least ``window`` words always holds a whole block of
``window // 2`` words that begins at a multiple of that length, wherever the
repeat itself begins. So only these non-overlapping blocks are indexed, and the
rolling blocks at every word of every document probe the index. Around each
hit, all windows that contain it are settled exactly: a window is removed when
its word sequence also begins earlier in the corpus. Overlapping removed windows
together form the maximal repeated passage.

Hashes travel in packed arrays, one row for each task's share of a bucket
instead of one row for each word. A task compares the sequences of about a
million words before it sends them, and sends one entry for all that are equal.
So no task has to hold all copies of a passage that a third of all documents share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.lookup import broadcast_if_light, free_name
from giftledger.llm.words import (
    NOT_SPACE,
    covered,
    find_words,
    merged,
    text_slices,
    window_hashes,
    window_starts,
    word_hashes,
)
from giftledger.sources.tables import read_table, stage

WINDOW = 20

# Words gathered in a task before its hashes are dealt out to buckets.
_GATHERED_WORDS = 2_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "bucket int, part string, hashes binary, places binary"


def _bucket_bits(spark: SparkSession) -> int:
    """Buckets (as a power of two): about four for each shuffle partition."""
    return min(20, max(4, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()))


def _planes(values: np.ndarray) -> bytes:
    """The bytes of ``values`` by significance, which the shuffle compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _deal(buckets: np.ndarray, bits: int):
    """Bucket numbers with rows, and the rows of each in their order."""
    order = np.argsort(buckets.astype(np.uint16 if bits <= 16 else np.uint32), kind="stable")
    ends = np.cumsum(np.bincount(buckets, minlength=1 << bits))
    for bucket in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(bucket), order[ends[bucket - 1] if bucket else 0:ends[bucket]]


def _places(at: np.ndarray) -> bytes:
    """Documents and word numbers, packed by ``_planes``."""
    return _planes(np.ascontiguousarray(at[:, 0])) + _planes(at[:, 1].astype(np.uint32))


def _from_places(data: bytes) -> np.ndarray:
    cut = len(data) // 12 * 8
    return np.stack([_from_planes(data[:cut], np.int64), _from_planes(data[cut:], np.uint32)], axis=1)


def _packed_rows(rows) -> pa.RecordBatch:
    buckets, hashes, places = list(zip(*rows)) or [()] * 3
    return pa.record_batch([pa.array(buckets, pa.int32()), pa.nulls(len(buckets), pa.string()),
                            pa.array(hashes, pa.binary()), pa.array(places, pa.binary())],
                           ["bucket", "part", "hashes", "places"])


def _runs(first: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """Pairs of words as runs in which both count up by one: first word, its copy and the length, as rows."""
    order = np.argsort(copy, kind="stable")
    first, copy = first[order], copy[order]
    begins = np.flatnonzero(np.append(True, (np.diff(first) != 1) | (np.diff(copy) != 1))[:len(copy)])
    return np.stack([first[begins], copy[begins], np.diff(begins, append=len(copy))])


def _with_copies(hits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Sorted ``hits`` and the copies that ``runs`` names for them, sorted."""
    first, copy, length = runs
    lo, hi = np.searchsorted(hits, first), np.searchsorted(hits, first + length)
    n = hi - lo
    which = np.arange(n.sum()) + np.repeat(lo - (np.cumsum(n) - n), n)
    return np.sort(np.append(hits, hits[which] + np.repeat(copy - first, n)))


def _in_order(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``at`` by hash and place, which rows of it repeat the hash before, and which are at a later place."""
    order = np.lexsort((at[:, 1], at[:, 0], hashes[:, 0]))
    h, at = hashes[order], at[order]
    again = np.zeros(len(h), dtype=bool)
    again[1:] = np.all(h[1:] == h[:-1], axis=1)
    # the same place may come twice when rows repeat a doc_id
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(h))))
    return order, again, again & np.any(at != at[first], axis=1)


def _top(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def shared_anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that hold a block which equals an indexed block elsewhere: ``doc_id`` and ``anchors``.

    ``anchors`` packs the words at which such windows may begin, as spans of
    32-bit numbers. Documents without any are left out.
    """
    block, bits = window // 2, _bucket_bits(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, packs = TaskContext.get(), 0
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        hashes: list[np.ndarray] = []
        places: list[np.ndarray] = []
        total = 0

        def pack() -> pa.RecordBatch:
            nonlocal packs
            part, h, at = f"{task.partitionId()}-{packs}", np.concatenate(hashes), np.concatenate(places)
            packs += 1
            # one entry for equal blocks, at the first of them, tells if there are several and if any is indexed
            order = np.argsort(h, kind="stable")
            h, at = h[order], at[order]
            new = np.append(True, h[1:] != h[:-1])[:len(h)]
            heads, word = np.flatnonzero(new), at >> 1
            copies = _runs(word[heads][np.cumsum(new)[~new] - 1].astype(np.int64), word[~new].astype(np.int64))
            if len(h):
                several = np.diff(heads, append=len(h)) > 1
                h, at = h[heads], 4 * word[heads] + 2 * several + np.bitwise_or.reduceat(at & 1, heads)
            rows = [(b, part, _planes((h[i] >> np.uint64(32 - bits)).astype(np.uint32)), _planes(at[i].astype(np.uint32)))
                    for b, i in _deal(_top(h, bits), bits)]
            # which document holds which words, and the copies, go along to where the part is put together again
            own = np.concatenate(ids)
            rows.append((zlib.crc32(part.encode()) % (1 << bits), part, None, np.concatenate(
                [[len(own)], own, np.concatenate(sizes), copies.ravel()]).astype(np.int64).tobytes()))
            return pa.record_batch([pa.array(c, k) for c, k in zip(
                zip(*rows), (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                ["bucket", "part", "hashes", "places"])

        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, NOT_SPACE)
                starts = window_starts(words, block)
                doc = words.document_of(starts)
                # a document below one window in length holds no repeat
                starts, doc = (x[words.lengths()[doc] >= window] for x in (starts, doc))
                hashes.append(window_hashes(word_hashes(data, words), starts, block))
                is_indexed = (starts - words.bounds[doc]) % block == 0
                places.append((2 * (starts + total) + is_indexed).astype(np.uint32))
                ids.append(doc_ids[first:last].astype(np.int64))
                sizes.append(words.lengths())
                total += len(words.starts)
                if total >= _GATHERED_WORDS:
                    yield pack()
                    ids, sizes, hashes, places, total = [], [], [], [], 0
        if ids:
            yield pack()

    def match(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["hashes"].is_null()).select(["part", "places"])
        rows = rows.filter(rows["hashes"].is_valid())
        parts = rows["part"].to_pylist()
        hashes = [_from_planes(x.as_py(), np.uint32) for x in rows["hashes"]]
        places = [_from_planes(x.as_py(), np.uint32) for x in rows["places"]]
        found = []
        if hashes:
            h, at = np.concatenate(hashes), np.concatenate(places)
            index = np.unique(h[at % 2 == 1])
            if len(index):
                slot = np.minimum(np.searchsorted(index, h), len(index) - 1)
                slot[index[slot] != h] = len(index)
                twice = np.bincount(slot, 1 + (at >> 1 & 1), len(index) + 1) > 1
                twice[-1] = False
                hit = twice[slot]
                ends = np.cumsum([len(x) for x in hashes])
                found = [(p, (at[e - len(x):e][hit[e - len(x):e]] >> 2).tobytes()) for p, x, e in zip(parts, hashes, ends)]
        part = pa.array([p for p, x in found if x], pa.string())
        hits = pa.array([x for _, x in found if x], pa.binary())
        return pa.concat_tables([
            pa.table({"part": own["part"], "documents": own["places"], "hits": pa.nulls(len(own), pa.binary())}),
            pa.table({"part": part, "documents": pa.nulls(len(part), pa.binary()), "hits": hits})])

    def place(rows: pa.Table) -> pa.Table:
        packed = np.frombuffer(rows["documents"].drop_null()[0].as_py(), np.int64)
        ids, sizes, copies = np.split(packed[1:], [packed[0], 2 * packed[0]])
        bounds = np.append(0, np.cumsum(sizes))
        hits = np.sort(np.frombuffer(b"".join(rows["hits"].drop_null().to_pylist()), np.uint32).astype(np.int64))
        hits = _with_copies(hits, copies.reshape(3, -1))
        cuts = np.searchsorted(hits, bounds)
        some = np.flatnonzero(np.diff(cuts))
        # the windows that hold a whole block begin up to window - block words before it
        anchors = [np.maximum(merged(hits[cuts[d]:cuts[d + 1]] - bounds[d] - (window - block), window - block + 1), 0)
                   for d in some]
        return pa.table({"doc_id": pa.array(ids[some]),
                         "anchors": pa.array([a.astype(np.uint32).tobytes() for a in anchors], pa.binary())})

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(probe, _PACKED)
            .groupBy("bucket").applyInArrow(match, "part string, documents binary, hits binary")
            .groupBy("part").applyInArrow(place, "doc_id bigint, anchors binary"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The passages to cut, one row per document that has any: ``doc_id`` and ``spans``.

    ``spans`` packs the first word and the end of each passage as 32-bit numbers.
    """
    bits = _bucket_bits(docs.sparkSession)
    owner_bits = max(4, bits - 4)  # few windows are repeats, so documents need fewer buckets
    anchors, _ = stage(shared_anchors(docs, window), "anchors")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[np.ndarray] = []
        keys: list[np.ndarray] = []
        held = 0

        def pack() -> pa.RecordBatch:
            h, at = np.concatenate(hashes), np.concatenate(keys)
            order, again, later = _in_order(h, at)
            first, repeats = order[~again], at[order[later]]
            h, at = h[first], at[first]
            # repeats that are certain already go by document; of each sequence, only the first place is compared on.
            # the second hash chooses the bucket, so both together tell sequences apart
            return _packed_rows([
                *((b, _planes(h[i, 0]), _places(at[i])) for b, i in _deal(_top(h[:, 1], bits), bits)),
                *((b, None, _places(repeats[i])) for b, i in _deal(by_document(repeats, bits), bits))])

        for batch in batches:
            doc_ids, anchored = batch.column("doc_id").to_numpy(), batch.column("anchors")
            for first, last, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, NOT_SPACE)
                near = np.concatenate([np.frombuffer(anchored[first + d].as_py(), np.uint32).reshape(-1, 2) + words.bounds[d]
                                       for d in range(last - first)])
                starts = window_starts(words, window)
                starts = starts[covered(near, len(words.starts) + window)[starts]]
                h = word_hashes(data, words)
                doc = words.document_of(starts)
                hashes.append(np.stack([window_hashes(h, starts, window),
                                        window_hashes(h ^ (h >> np.uint64(7)), starts, window)], axis=1))
                keys.append(np.stack([doc_ids[first:last][doc], starts - words.bounds[doc]], axis=1))
                held += len(starts)
                if held >= _GATHERED_WORDS // 2:
                    yield pack()
                    hashes, keys, held = [], [], 0
        if held:
            yield pack()

    def by_document(at: np.ndarray, bits: int) -> np.ndarray:
        return _top(at[:, 0].astype(np.uint64) * _SPREAD, bits)

    def settle(rows: pa.Table) -> pa.Table:
        certain = rows.filter(rows["hashes"].is_null())
        out = [(b >> (bits - owner_bits), None, p)
               for b, p in zip(certain["bucket"].to_pylist(), certain["places"].to_pylist())]
        rows = rows.filter(rows["hashes"].is_valid())
        if len(rows):
            h = np.concatenate([_from_planes(x.as_py(), np.uint64) for x in rows["hashes"]])
            at = np.concatenate([_from_places(x.as_py()) for x in rows["places"]])
            order, _, later = _in_order(h[:, None], at)
            at = at[order[later]]
            out += [(b, None, _places(at[i])) for b, i in _deal(by_document(at, owner_bits), owner_bits)]
        return pa.Table.from_batches([_packed_rows(out)])

    def merge(rows: pa.Table) -> pa.Table:
        at = np.concatenate([_from_places(x.as_py()) for x in rows["places"]])
        at = at[np.argsort(at[:, 0], kind="stable")]
        ids, cuts = np.unique(at[:, 0], return_index=True)
        spans = [merged(own, window).astype(np.uint32).tobytes() for own in np.split(at[:, 1], cuts[1:])]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "spans": pa.array(spans, pa.binary())})

    near = broadcast_if_light(anchors, "anchors")
    return (docs.select(F.col("doc_id").cast("bigint"), "text").join(near, "doc_id").mapInArrow(gather, _PACKED)
            .groupBy("bucket").applyInArrow(settle, _PACKED)
            .groupBy("bucket").applyInArrow(merge, "doc_id bigint, spans binary"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word out of ``text`` that lies in a window which also begins earlier.

    Earlier means in a smaller ``doc_id``, or before it in the same document.
    All windows are judged on the texts as given. Returns the columns of
    ``docs`` with the text that is left (white space around cut passages is
    kept once), and ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256
    of the kept words joined by single spaces; columns of these names are
    replaced.

    NULL text stays NULL and has no words. A document under ``window`` words
    never loses any. Rows without ``doc_id`` are left as they are and make no
    other text a repeat. Rows that repeat a ``doc_id`` count as one document at
    one place, so they do not remove each other, and what is removed from one is
    removed from all.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    docs = docs.drop(*added)
    doc, repeats = free_name("repeated_doc", docs), free_name("repeats", docs)
    found, _ = stage(repeated_spans(docs, window).toDF(doc, repeats), "repeats")
    near = broadcast_if_light(found, repeats)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans = batch.column("text"), batch.column(repeats)
            texts, n_words, n_removed, digests = [], [], [], []
            for first, last, data, offsets in text_slices(text):
                words = find_words(data, offsets, NOT_SPACE)
                raw = data.tobytes()
                for d in range(last - first):
                    own = raw[offsets[d]:offsets[d + 1]]
                    lo, hi = words.bounds[d], words.bounds[d + 1]
                    kept, gone, packed = own.split(), 0, spans[first + d].as_py()
                    if packed:
                        drop = covered(np.minimum(np.frombuffer(packed, np.uint32).reshape(-1, 2), hi - lo), hi - lo)
                        gone = int(drop.sum())
                        kept = [w for w, x in zip(kept, drop.tolist()) if not x]
                        # each word takes the white space behind it along
                        begins = np.append(words.starts[lo:hi], offsets[d + 1]) - offsets[d]
                        edge = np.flatnonzero(np.diff(drop, prepend=True, append=True))
                        own = own[:begins[0]] + b"".join(own[begins[a]:begins[b]] for a, b in zip(edge[::2], edge[1::2]))
                    texts.append(own.decode() if text[first + d].is_valid else None)
                    n_words.append(hi - lo)
                    n_removed.append(gone)
                    digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            out = {c: batch.column(c) for c in columns}
            out |= {"text": pa.array(texts, text.type), "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
            yield pa.record_batch(list(out.values()), list(out))

    schema = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint"),
                               "kept_sha256": F.lit("")}).schema
    return docs.join(near, F.col("doc_id") == F.col(doc), "left").drop(doc).mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, and how many of them repeat an earlier passage of 20 words or more."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
