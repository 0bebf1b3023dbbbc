"""The prefix tree against a plain Python version. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from giftledger.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = crc32(str(c).encode()) % 6
        whole = tuple(turns.get(c - c % 100, [])[:h] + turns[c][h:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def check(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x")).repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    got = sorted(tuple(r) for r in C.conversation_tree(spark, str(tmp_path)).collect())
    assert got == expected(rows)


def made_up(seed, n, texts):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(330), n):
        begin = rng.choice([0, 0, 0, 7])
        rows += [(c, begin + t, rng.choice(["user", "assistant"][t % 2:][:1] + [None] * (rng.random() < .1)), rng.choice(texts))
                 for t in range(rng.randint(1, 9))]
    return rows


def test_matches_plain_python(spark, tmp_path):
    rows = made_up(1, 150, ["hello", "héé", "", None, "go on"])
    rows += [(400, None, "user", "first"), (400, 2, "user", "b"), (400, 2, "user", "a"), (400, 2, "user", "a")]
    rows += [(c, t, "user", "same") for c in range(500, 530) for t in range(7)]
    check(spark, rows, tmp_path)


def test_long_conversations_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_TURNS", 3)
    rows = made_up(2, 60, ["a", "b"]) + [(c, t, "user", f"t{t}") for c in (600, 601, 602) for t in range(-5, 20)]
    check(spark, rows, tmp_path)


def test_collisions_are_found(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA)
    blind = (1, 1, 1, 1)  # with X = 1 the order of turns makes no difference
    with pytest.raises(RuntimeError):
        C.prefix_tree(turns, F.col("conv_id"), F.lit(0), [blind])
    assert C.prefix_tree(turns, F.col("conv_id"), F.lit(0), [blind, C.MULTIPLIERS[0]]).count() == 5


def test_empty_table(spark):
    assert C.prefix_tree(spark.createDataFrame([], SCHEMA), F.col("conv_id"), F.lit(2)).collect() == []
