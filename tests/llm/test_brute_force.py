"""Whole results of the text queries against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from giftledger.llm import decontaminate, licences, simhash, substrings, urls, vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed: int = 1) -> list:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Été", "A-b", "x y", "😀", "UP"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 70))) for _ in range(80)]
    near = [t + " tail" for t in made[:25]] + [t.replace(" ", "\n", 2) for t in made[:10]]
    return [None, "", " \t", "one", "Two words", *made, *near, made[3], made[3], made[7] + " " + made[8]]


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, repeats string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables):
    prints = {i: fingerprint(t) for i, t in enumerate(texts())}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least != group[a]
            group[a] = least
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, tables).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(set(group.values())) < len(group) - 5


def without_repeats(docs: list) -> dict:
    """Words, removed words and the digest of the kept ones, for texts in the order of their ids."""
    seen, expected = set(), {}
    for i, text in enumerate(docs):
        words, drop = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                drop.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in drop)
        expected[i] = (len(words), len(drop), hashlib.sha256(kept.encode()).hexdigest())
    return expected


def test_repeated_passages(spark, tables):
    assert {r[0]: tuple(r)[1:] for r in substrings.document_repeats(spark, tables).collect()} == without_repeats(texts())


@pytest.mark.parametrize("gathered", [200, 2_000_000])
def test_passage_in_a_third_of_all_documents(spark, monkeypatch, gathered):
    monkeypatch.setattr(substrings, "_GATHERED_WORDS", gathered)
    rng = random.Random(5)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(5, 60))) for _ in range(240)]
    passage = " ".join(f"p{i}" for i in range(37))
    docs = [f"{t} {passage} {t[:9]}" if i % 3 == 0 else t for i, t in enumerate(own)]
    docs += ["same " * 500, "a b c " * 90, passage, " ".join([passage] * 4), "same " * 30]
    rows = [(i, t) for i, t in enumerate(docs)]
    rng.shuffle(rows)
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.without_repeats(made).collect()}
    assert got == without_repeats(docs)


def test_benchmark_passages(spark, tables):
    items = [(2, " ".join(texts()[9].split()[:12])), (10, "ONE"), (3, texts()[12]), (4, None), (5, "..."), (6, "two words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts()):
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at:at + n])]
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in decontaminate.document_contamination(spark, tables).collect()}
    assert got == expected and sum(v[-1] for v in expected.values()) > 3


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(4)
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "example.com", "org", "com.au", "x.com", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x", "/fr/a", "/de/", "/de#x", "?/de/", "/a/fr/"]
    rows = [(i, f"https://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(200)] + [(900, None), (901, "example.org/es/"), (902, "")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]
    expected = {}
    for i, url in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        expected[i] = (host, path, rule, verdict)
    assert {r.page_id: tuple(r)[1:5] for r in urls.page_verdicts(spark, str(tmp_path)).collect()} == expected


def test_many_rules_and_rules_without_path(spark):
    rules = [urls.Rule("block", f"h{i}.com", "") for i in range(12_000)]
    pages = spark.createDataFrame([(1, "http://h7.com"), (2, "http://a.h11999.com/x"), (3, "http://h7.community/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_nearest_vectors_in_many_groups(spark, tmp_path, monkeypatch):
    for name, value in {"TREE_VECTORS": 50, "QUERY_BLOCK": 4, "GROUP_BLOCKS": 2}.items():
        monkeypatch.setattr(vectors, name, value)
    data = np.random.default_rng(3).normal(size=(400, 6)).astype(np.float32)
    data[17] = data[40]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(500, None), (520, [float("nan")] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    scaled = np.floor(data.astype(np.float64) * 64).astype(np.int64)
    expected = set()
    for q in range(0, 400, 20):
        scores = scaled @ scaled[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:20]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, vectors.nearest_embeddings(spark, str(tmp_path)).collect())) == expected


def test_licences_with_any_column_names(spark):
    names = ["directory", "file", "near", "own_path", "file_path"]
    rows = [("a/LICENSE", "SPDX-License-Identifier: MIT", *names), ("a/b/x.py", "code", *names), ("c.py", None, *names)]
    files = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["path", "text", *names]))
    found = {r.path: (r.licence, r.licence_origin, r.near) for r in licences.file_licences(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice", "near"), "a/b/x.py": ("MIT", "directory", "near"), "c.py": (None, None, "near")}
