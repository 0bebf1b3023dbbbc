"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from giftledger.llm import decontaminate, html_text, language, licences, packing, simhash, substrings, tokens, toxicity, urls, vectors

DOCS = "doc_id bigint, text string, spans string"  # the last clashes with names used inside


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = made_up_text(1, 40)
    texts = [made_up_text(2, 60), shared, f"{made_up_text(3, 30)}\n{shared}  {made_up_text(4, 15)}", made_up_text(2, 60), None, "", " \t",
             "one", f"{shared} {shared}", made_up_text(5, 5000), "Été " + made_up_text(2, 60)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def test_repeats_match_brute_force(docs):
    seen, expected = set(), {}
    for r in docs.orderBy("doc_id").collect():
        words = (r.text or "").split()
        drop = set()
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                drop.update(range(i, i + 20))
            seen.add(key)
        expected[r.doc_id] = (len(words), len(drop), [w for i, w in enumerate(words) if i not in drop])
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in substrings.without_repeats(docs).collect()}
    assert got == expected and any(v[1] for v in expected.values())


def test_near_duplicates_match_all_pairs(docs):
    rows = {r.doc_id: np.uint64(r.fingerprint % 2**64) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if np.bitwise_count(rows[a] ^ rows[b]) <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == group
    assert simhash.keep_one_of_each_group(docs.union(docs)).count() == len(set(group.values()))


def test_covering_masks_miss_every_small_set_of_bits():
    masks = simhash.covering_masks(3)
    rng = random.Random(0)
    assert len(masks) == 15
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_large_bucket_links_like_small_ones():
    prints = np.unique(np.random.default_rng(1).integers(0, 2**9, 200).astype(np.uint64) << np.uint64(3))
    label = simhash._flood(prints, 1)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 1
    assert (label == simhash._components(len(prints), *np.nonzero(near))).all()


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(7, made_up_text(1, 12)), (8, "ONE"), (9, None), (None, "zz")], "item_id bigint, text string")
    found = {r.doc_id: (len(r.hits) // 4, r["items"], r.longest_match) for r in decontaminate.find_overlaps(docs, items).collect()}
    assert found[1] == (12, ["7"], 12) and found[8] == (24, ["7"], 12) and found[7] == (1, ["8"], 1) and found[0][2] == 0
    assert {r.doc_id for r in decontaminate.without_contaminated(docs, items).collect()} == {0, 3, 4, 5, 6, 9, 10}
    assert decontaminate.without_contaminated(docs, items.limit(0)).count() == docs.count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_and_packing(docs):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    own = tokens.Encoder(vocabulary)
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    for text in ("", " a", "a  b \n c ", "don't 12 é–ü <|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  x", "x\ty\n"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == public.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, vocabulary, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id").length
    assert (rows.offset == by.cumsum() - rows.length).all() and by.sum().max() <= 64
    assert set(rows.doc_id) == set(range(11))


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(3)
    for capacity in (5, 30, 100):
        counts = {n: rng.randrange(1, 30) for n in range(1, capacity + 1) if rng.random() < 0.5}
        used: dict[int, int] = {}
        for length, runs in packing.pack_lengths(counts, capacity).items():
            for (a, sequence, each, _), b in zip(runs, [*runs[1:, 0], counts[length]]):
                for i in range(b - a):
                    used[sequence + i // each] = used.get(sequence + i // each, 0) + length
        assert max(used.values()) <= capacity and sum(used.values()) == sum(k * v for k, v in counts.items())


def test_urls(spark):
    rules = (urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/en/1"))
    pages = spark.createDataFrame([(1, "http://A.Example.org/en/12?x"), (2, "http://notexample.org/en/1"), (3, "example.org/en/1"), (4, None)],
                                  "page_id bigint, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.example.org", "example.org/en/1", "block"), 2: ("notexample.org", "org/", "allow"), 3: ("", None, "allow"),
                   4: ("", None, "allow")}


def test_main_text():
    page = """<title>t</title><nav>Menu, menu</nav><div id=post><h1>Head</h1><p>One, two &amp;
      three<br>four<p>Five, six</div><div class="comments"><p>Nice, very, nice, indeed, yes</div><footer>f</footer>"""
    assert html_text.main_text(page) == "Head\nOne, two & three four\nFive, six"
    assert [html_text.main_text(x) for x in (None, "", "<script>x", "<p>a<p>b")] == ["", "", "", "a\nb"]


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(0)
    values = rng.integers(-3, 4, (300, 4)).astype(float)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (920, [1.0, None, 0.0, 0.0]), (940, [float("nan")] * 4)]
    found = vectors.top_products(spark.createDataFrame(rows, "vec_id bigint, vector array<double>"), "vec_id % 20 = 0", 7)
    expected = []
    for q in range(0, 300, 20):
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_licences(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/x", "text"), ("c/y", "z\nlicensed under CC BY-NC 4.0\n"),
                                   ("c/z", None), (None, "t")], "path string, text string")
    got = {r.path: (r.licence, r.licence_origin) for r in licences.file_licences(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/x": ("MIT", "directory"), "c/y": ("CC-BY-NC-4.0", "notice"), "c/z": (None, None),
                   None: (None, None)}


def test_notices_without_the_word_licence(spark):
    lines = {"a": ("Text\nCC BY-SA 4.0", "CC-BY-SA-4.0"), "b": ("Available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
             "c": ("// Use of this source code is governed by a BSD-style\n// license", "BSD-3-Clause"), "d": ("Summit by the source", None)}
    files = spark.createDataFrame([(k, v[0]) for k, v in lines.items()], "path string, text string")
    assert {r.path: r.licence for r in licences.file_licences(files).collect()} == {k: v[1] for k, v in lines.items()}
    own = licences.file_licences(files, {"Own": "Summit by the source"}).where("licence = 'Own'").collect()
    assert [r.path for r in own] == ["d"]


def test_standard_texts_and_headers(spark):
    texts = Path(licences.__file__).parent / "licence_texts"
    gpl = "".join(f" * {line}\n" for line in licences.HEADERS["GPL-3.0"].splitlines())
    cases = {"m/LICENSE": ("MIT License\n\nCopyright (c) 2020 A. Name\n\n" + (texts / "MIT.txt").read_text(), "MIT"), "m/src/x.py": ("x = 1", "MIT"),
             "b/COPYING": ((texts / "BSD-2-Clause.txt").read_text(), "BSD-2-Clause"), "g/COPYING": ((texts / "GPL-2.0.txt").read_text(), "GPL-2.0"),
             "s.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "t.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
             "u.c": (f"/*\n * Copyright (C) 2020 A. Name\n *\n{gpl} */\nint main() {{ return 0; }}\n", "GPL-3.0"),
             "v.md": ("MIT License", "MIT"), "w.c": ("// SPDX-License-Identifier: Other-1.0", None), "n.txt": ("the software is of any use to the people", None)}
    files = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "path string, text string")
    assert {r.path: r.licence for r in licences.file_licences(files).collect()} == {k: v[1] for k, v in cases.items()}


def test_language_and_toxicity_on_held_out_rows(spark):
    folder = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    rows = {r.doc_id: r for r in language.document_languages(spark, f"{folder}/sf0.01").collect()}
    table = spark.read.parquet(f"{folder}/sf0.01/documents.parquet")
    held = [(r.lang, rows[r.doc_id].lang_pred) for r in table.select("doc_id", "lang").collect() if rows[r.doc_id].held_out and r.lang]
    assert sum(a == b for a, b in held) > 0.97 * len(held)
    labels = spark.read.parquet(f"{folder}/sf0.01/labels.parquet")
    judged = toxicity.judge(table, labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0").toDF("doc_id", "q", "y"), "doc_id")
    assert judged.where("toxic = (y = 1)").count() > 0.93 * judged.count()
    assert not any(r.toxic for r in toxicity.judge(table, labels.limit(0)).collect())
