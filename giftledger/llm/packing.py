"""Packing of documents into training sequences of a fixed number of tokens.

Documents above a third of a sequence fit at most twice, so they are paired
first: the longest with the longest partner that fits. Smaller documents then
go, longest first, to the sequence with the smallest gap that holds them, and
new sequences open only when no gap does.

Which document of a given length goes where makes no difference to the number of
sequences. So the driver packs only the histogram of lengths (one count for each
length up to the sequence length) into runs such as "the next 500 documents of 812 tokens
open sequences 9,000 to 9,499", and tasks look up each document by its number
among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftledger.llm.tokens import encoder
from giftledger.sources.tables import read_table, stage

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"


def pack_lengths(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Plan sequences for ``counts`` documents of each length.

    Returns for each length an array with rows ``(number, sequence, each, offset)``:
    from document ``number`` on, ``each`` documents go to every sequence from
    ``sequence`` on, the first at ``offset``.
    """
    left = defaultdict(int, counts)
    taken: dict[int, int] = defaultdict(int)
    runs: dict[int, list] = defaultdict(list)
    gaps: list[list] = [[] for _ in range(capacity + 1)]  # by gap: (first sequence, sequences)
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        runs[length].append((taken[length], sequence, each, offset))
        taken[length] += sequences * each
        left[length] -= sequences * each

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            partner = next((p for p in range(min(capacity - length, length), third, -1) if left[p] > (p == length)), 0)
            n = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
            if partner == length:
                put(length, opened, n, 2, 0)
            else:
                put(length, opened, n, 1, 0)
                if partner:
                    put(partner, opened, n, 1, length)
            gaps[capacity - length - partner].append((opened, n))
            opened += n

    for length in range(third, 0, -1):
        gap = length
        while left[length]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:
                gaps[capacity].append((opened, -(-left[length] // (capacity // length))))
                opened += gaps[capacity][0][1]
            sequence, n = gaps[gap].pop()
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                put(length, sequence, full, each, capacity - gap)
                gaps[gap - each * length].append((sequence, full))
            if full < n:
                some = left[length]
                if some:
                    put(length, sequence + full, 1, some, capacity - gap)
                    gaps[gap - some * length].append((sequence + full, 1))
                if full + bool(some) < n:
                    gaps[gap].append((sequence + full + bool(some), n - full - bool(some)))
    return {length: np.array(r, dtype=np.int64) for length, r in runs.items()}


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Cut every document's ids and ``end_id`` into pieces of at most ``capacity`` tokens.

    Only documents above ``capacity`` are cut; all their pieces but the first
    are full. Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, with ``with_ids`` also ``ids`` (packed 32-bit numbers), and
    ``batch`` and ``nth``, which number the pieces of each length in a batch.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(sent.value).encode
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            number += 1
            rows, seen = [], defaultdict(int)
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                n, piece, start = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start - 1) % capacity + 1 if not start else capacity
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((row, piece, start, length, zlib.crc32(own), own if with_ids else None, number, seen[length]))
                    seen[length] += 1
                    piece, start = piece + 1, start + length
            columns = list(zip(*rows)) or [()] * 8
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            out = [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                   *(pa.array(c, k) for c, k in zip(columns[1:], kinds))]
            yield pa.record_batch(out, ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "batch", "nth"])

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, batch bigint, nth bigint")
    return pieces if with_ids else pieces.drop("ids")


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` without the numbering, and
    ``sequence_id`` and ``offset``: where in which sequence the piece lies.
    Sequences have no gaps before or between pieces. A NULL or empty text is a document of
    ``end_id`` alone. Every row is packed, also repeated ones and rows without
    ``doc_id``; an empty table gives an empty result.
    """
    pieces, _ = stage(token_pieces(docs, vocabulary, capacity, end_id, with_ids), "pieces")
    by_batch = pieces.groupBy("batch", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("batch")) - F.col("count")
    numbered, _ = stage(by_batch.select("batch", "length", before.alias("before"), "count"), "lengths")
    plan = pack_lengths({r[0]: r[1] for r in numbered.groupBy("length").agg(F.sum("count")).collect()}, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("before").to_numpy() + batch.column("nth").to_numpy()
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            order = np.argsort(length, kind="stable")
            kinds, first = np.unique(length[order], return_index=True)
            for kind, own in zip(kinds, np.split(order, first[1:])):
                runs = plan[int(kind)]
                run_of = runs[np.searchsorted(runs[:, 0], number[own], side="right") - 1]
                nth = number[own] - run_of[:, 0]
                sequence[own] = run_of[:, 1] + nth // run_of[:, 2]
                offset[own] = run_of[:, 3] + nth % run_of[:, 2] * kind
            kept = batch.drop_columns(["before", "nth", "batch"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(offset)],
                                  [*kept.schema.names, "sequence_id", "offset"])

    placed = pieces.join(numbered.drop("count"), ["batch", "length"]).select(*pieces.columns, "before")
    out = pieces.drop("batch", "nth").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    return placed.mapInArrow(run, out.schema)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), read_vocabulary())
