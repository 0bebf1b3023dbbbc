"""Benchmark passages in training documents, found with suffix arrays.

Each task builds suffix arrays over its documents (a shard at a time): the word
positions of the shard in the lexicographic order of the words that follow.
Every suffix of every benchmark item is then binary-searched in every shard. The
range it falls in gives all places where at least a window of it occurs
verbatim, and each is extended to its longest match.

A position can only begin a match if the words from it on all occur in the
benchmark, for as many words as the shortest window has. Other positions are
left out of the suffix array, which changes no search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.words import ALPHANUMERIC, LOWER, find_words, text_slices, word_hashes
from giftledger.sources.tables import read_table

WINDOW = 10

# Benchmark text searched in one pass over the documents; a larger benchmark takes several.
BLOCK_BYTES = 32 << 20

_FOUND = "n_words bigint, hits binary, items array<string>, longest_match int"


@dataclass
class Suffixes:
    """The suffixes of benchmark items, as word numbers, and their windows in sorted order."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here plus 1
    text: np.ndarray  # word numbers of all items, each item followed by a 0
    items: np.ndarray  # item of each word of ``text``
    item_ids: list[str | None]
    windows: np.ndarray  # distinct windows, sorted
    sizes: np.ndarray  # words in each window
    first: np.ndarray  # where each window's suffixes begin in ``places``
    places: np.ndarray  # suffixes by window


def _rows(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` words from each start, as byte strings that sort like the words."""
    steps = np.arange(width)
    words = np.where(steps < sizes[:, None], text[np.minimum(starts[:, None] + steps, len(text) - 1)], 0)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * width}").ravel()


def benchmark_suffixes(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Suffixes | None:
    """Prepare items (id, text) for searching; None if they hold no word."""
    hashes, owners = [], []
    row = 0
    for _, _, data, offsets in text_slices(pa.array([t for _, t in items], pa.string())):
        data = LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes.append(word_hashes(data, words))
        owners.append(words.document_of(np.arange(len(words.starts))) + row)
        row += len(offsets) - 1
    if not any(map(len, hashes)):
        return None
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    at = np.arange(len(owners)) + np.cumsum(np.diff(owners, prepend=owners[0]) != 0)
    text = np.zeros(at[-1] + 2, dtype=np.int64)
    item = np.full(len(text), -1)
    text[at], item[at] = numbers + 1, owners
    size = np.bincount(owners)[owners]  # of the item that each word is in
    ends = np.flatnonzero(text == 0)
    left = ends[np.searchsorted(ends, at)] - at  # words from each suffix to its item's end
    whole = left >= np.minimum(size, window)
    starts, sizes = at[whole], np.minimum(size, window)[whole]
    rows, which = np.unique(_rows(text, starts, sizes, window), return_inverse=True)
    order = np.argsort(which, kind="stable")
    first = np.searchsorted(which[order], np.arange(len(rows) + 1))
    return Suffixes(vocabulary, text, item, [i for i, _ in items], rows, sizes[order][first[:-1]], first, starts[order])


def _search(numbers: np.ndarray, bounds: np.ndarray, s: Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """Longest matches in a shard: first word, length, and place in the benchmark of each."""
    # how many benchmark words follow from each word on, within its document
    stops = np.unique(np.concatenate([np.flatnonzero(numbers == 0), bounds[1:]]))
    at = np.flatnonzero(numbers)
    run = stops[np.searchsorted(stops, at, side="right")] - at if len(at) else at
    at, run = at[run >= s.sizes.min()], run[run >= s.sizes.min()]
    if not len(at):
        return at, at, at
    suffixes = _rows(numbers, at, np.minimum(run, window), window)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    # a window shorter than the rows ends where any word may follow
    above = np.ascontiguousarray(s.windows).view(np.uint8).reshape(len(s.windows), -1).copy()
    above[np.arange(above.shape[1]) >= 4 * s.sizes[:, None]] = 255
    low = np.searchsorted(suffixes, s.windows, side="left")
    high = np.searchsorted(suffixes, above.view(s.windows.dtype).ravel(), side="right")
    found = np.flatnonzero(high > low)
    locations = np.concatenate([np.zeros(0, np.int64), *(np.arange(low[w], high[w]) for w in found)]).astype(np.int64)
    window_of = np.repeat(found, (high - low)[found])
    # every place in the benchmark that has this window
    copies = np.diff(s.first)[window_of]
    start = np.repeat(at[order][locations], copies)
    left = np.repeat(run[order][locations], copies)
    size = np.repeat(s.sizes[window_of], copies)
    nth = np.arange(len(start)) - np.repeat(np.cumsum(copies) - copies, copies)
    place = s.places[np.repeat(s.first[window_of], copies) + nth]
    growing = np.arange(len(start))
    while len(growing):
        growing = growing[size[growing] < left[growing]]
        n = size[growing]
        growing = growing[numbers[start[growing] + n] == s.text[place[growing] + n]]
        size[growing] += 1
    return start, size, place


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document.

    Words are runs of letters, digits and non-ASCII characters with A-Z in lower
    case. A passage is ``window`` consecutive words of an item, or all words of
    a shorter item. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``hits`` (the numbers of the words inside any passage, packed as 32-bit
    numbers), ``items`` (ids of the items with a passage there, each once, as
    sorted strings) and ``longest_match`` in words (0 if none).

    NULL and empty texts have no words, on either side. An item without
    ``item_id`` marks words but is not listed. Repeated rows on either side
    change nothing else, and with an empty benchmark nothing is found. A
    benchmark of any size is searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    source = docs.select("doc_id", "text")
    if blocks > 1:
        source = source.withColumn("row", F.xxhash64("doc_id", "text"))
    keys = [c for c in source.columns if c != "text"]

    def pass_over(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        sent = spark.sparkContext.broadcast(benchmark_suffixes([tuple(r) for r in part.collect()], window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [_overlaps(data, offsets, sent.value, window) for _, _, data, offsets in text_slices(batch.column("text"))]
                columns = list(zip(*(r for part in rows for r in part))) or [()] * 4
                yield pa.record_batch([*(batch.column(k) for k in keys), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.binary(), pa.list_(pa.string()), pa.int32())))],
                    [*keys, "n_words", "hits", "items", "longest_match"])

        return source.mapInArrow(run, f"doc_id {kind}, {'row bigint, ' if blocks > 1 else ''}{_FOUND}")

    if blocks == 1:
        return pass_over(0)
    found = pass_over(0)
    for block in range(1, blocks):
        found = found.union(pass_over(block))
    found = found.groupBy("row").agg(
        F.first("n_words").alias("n_words"), F.collect_set("hits").alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest_match").alias("longest_match"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.unique(np.frombuffer(b"".join(h), np.uint32)).tobytes() for h in batch.column("hits").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("hits"), "hits", pa.array(hits, pa.binary()))

    merged = found.mapInArrow(merge, f"row bigint, {_FOUND}")
    return source.select("doc_id", "row").join(merged, "row").drop("row")


def _overlaps(data: np.ndarray, offsets: np.ndarray, s: Suffixes | None, window: int) -> list[tuple]:
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    rows = [(n, b"", [], 0) for n in words.lengths().tolist()]
    if s is None or not len(words.starts):
        return rows
    hashes = word_hashes(data, words)
    slot = np.minimum(np.searchsorted(s.vocabulary, hashes), len(s.vocabulary) - 1)
    numbers = np.where(s.vocabulary[slot] == hashes, slot + 1, 0)
    start, size, place = _search(numbers, words.bounds, s, window)
    doc = words.document_of(start)
    for d in np.unique(doc):
        own = doc == d
        first = start[own] - words.bounds[d]
        hit = np.zeros(rows[d][0] + 1, dtype=np.int64)
        np.add.at(hit, first, 1)
        np.add.at(hit, first + size[own], -1)
        ids = {s.item_ids[i] for i in s.items[place[own]]} - {None}
        rows[d] = (rows[d][0], np.flatnonzero(np.cumsum(hit[:-1])).astype(np.uint32).tobytes(), sorted(ids), int(size[own].max()))
    return rows


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage; a row without ``doc_id`` is judged too."""
    columns = docs.columns
    whole = docs.select(F.struct(*columns).alias("doc_id"), "text")
    clean = find_overlaps(whole, benchmark, window).where("longest_match = 0")
    return clean.select(*[F.col("doc_id").getField(c).alias(c) for c in columns])


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in each document, and how many of its words they cover."""
    found = find_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    n_hit = (F.octet_length("hits") / 4).cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "longest_match")
