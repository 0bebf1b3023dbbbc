"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from giftledger.llm import resampling as R

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def features(text):
    w = words(text)
    return [crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(docs, target):
    s, t = Counter(b for _, x in docs for b in features(x)), Counter(b for x in target for b in features(x))
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in range(10000)]
    rows = {}
    for i, text in docs:
        f = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i, x in docs if len(words(x)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[:len(long) * 5 // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def make_texts():
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "x9", "🙂", "γ", "a_b", "A\0B", "tail\n", "it's"]
    docs = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)]
    docs += [None, "", "one", "...", docs[0], " ".join(rng.choices(vocabulary, k=5000)), "z" * 7000 + " end"]
    return list(enumerate(docs)), [" ".join(rng.choices(vocabulary[:3], k=40)) for _ in range(20)] + [None]


def test_matches_plain_python(spark, tmp_path, monkeypatch):
    docs, target = make_texts()
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in R.benchmark_like_documents(spark, str(tmp_path)).collect()}
    assert got == expected(docs, target)


def test_long_texts_are_cut_between_words(monkeypatch):
    import numpy as np
    import pyarrow as pa

    docs, _ = make_texts()
    monkeypatch.setattr(R, "_PIECE_BYTES", 50)
    found = {i: Counter() for i, _ in docs}
    for rows, buckets, _ in R.features(pa.array([t for _, t in docs], pa.string())):
        for row, bucket in zip(rows.tolist(), np.asarray(buckets).tolist()):
            found[row][bucket] += 1
    assert found == {i: Counter(features(t)) for i, t in docs}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert R.resample(empty, empty).collect() == []
    one = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_features, r["rank"]) for r in R.resample(one, empty).collect()) == [(0, 3, None), (1, 0, None)]
