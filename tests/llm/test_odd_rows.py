"""Rows that repeat an id, languages that only have short texts, and very long texts. The texts are made up for the test."""

from __future__ import annotations

import numpy as np

from giftledger.llm import language, simhash


def test_repeated_ids_lose_no_text(spark):
    a, b = "one text about rivers and boats on them", "another text that speaks of mountains instead"
    rows = [(2, b, 1), (5, a, 2), (5, b, 3), (5, a, 4), (None, a, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text int")
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.keep_one_of_each_group(docs).collect())
    assert kept == [(0, a), (2, b), (5, a)]


def test_language_with_short_texts_only_is_learned(spark):
    texts = ["the river runs through the old town and on to the sea " * 3] * 20 + ["el rio pasa por la ciudad vieja hasta el mar " * 3] * 20
    texts += ["žluťoučký"] * 20
    net = language.train(texts, ["en"] * 20 + ["es"] * 20 + ["cs"] * 20, epochs=3)
    docs = spark.createDataFrame([(1, "žluťoučký"), (2, texts[0]), (3, None)], "doc_id long, text string")
    found = {r[0]: r[1] for r in language.predict(docs, net).select("doc_id", "lang_pred").collect()}
    assert found == {1: "cs", 2: "en", 3: "und"}


def test_score_of_a_long_text_covers_all_its_windows(spark):
    net = language.train(["the cat and the dog"] * 20 + ["el gato y el perro"] * 20, ["en"] * 20 + ["es"] * 20, epochs=3)
    text = "the dog saw the cat " * 5_000 + "el perro y el gato " * 9_000  # 271,000 bytes, more than one block
    windows = [text[i:i + language.WINDOW_BYTES] for i in range(0, len(text), language.WINDOW_BYTES)]
    padded = np.array([list(w.encode().ljust(language.WINDOW_BYTES, b"\0")) for w in windows], np.uint8)
    want = np.average(net.probabilities(net.responses(padded)[0]), axis=0, weights=[len(w) for w in windows])
    (row,) = language.predict(spark.createDataFrame([(1, text)], "doc_id long, text string"), net).collect()
    assert row.lang_pred == net.languages[want.argmax()]
    assert abs(row.score - want.max()) < 1e-5
