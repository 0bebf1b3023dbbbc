"""The secret scan against plain regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from giftledger.llm import secret_scan as S
from giftledger.sources.tables import scratch_folder

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def texts():
    rng = random.Random(5)
    parts = ["token = ", "SECRET:", "api_key='", "AKIA", "AKIA" + "Q7" * 6, "0af3" * 8, "0af3" * 7, "é😀", " ", "\n", "=", "x" * 9,
             "password", "\"", "secret: token: abcdefghij", "-----BEGIN RSA PRIVATE KEY-----", "\0"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]
    return [None, "", *made, made[0], "token=abcdefgh " * 3000]


def test_base_spans_match_plain_regular_expressions(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, found int, content_id string")
    got = {r.doc_id: r.found for r in S.find_secrets(docs, scratch_folder(spark, "ledger"), keys=["doc_id"]).collect()}
    assert len(got) == len(rows)
    names = {r.name for r in S.BASE_RULES}
    for i, text in rows:
        assert [(f.rule, f.start, f.end) for f in got[i] if f.rule in names] == base_spans(text or ""), text
    assert any(f.rule == "private_key" for found in got.values() for f in found)


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in S.document_secrets(spark, str(tmp_path)).collect():
        spans = base_spans(texts()[row.doc_id] or "")
        kinds = [s[0] for s in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        digest = ",".join(":".join(map(str, s)) for s in spans)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()


def test_only_unseen_contents_and_rules_are_scanned(spark):
    ledger = scratch_folder(spark, "ledger")
    rules = [S.SecretRule("word", "alpha")]

    def scan(rows, rules):
        found = S.find_secrets(spark.createDataFrame(rows, "path string, version int, text string"), ledger, rules).collect()
        return {(r.path, r.version): [(f.rule, f.start) for f in r.found] for r in found}

    def scans():
        return sorted((bytes(r.content_id), tuple(r.rules)) for r in spark.read.parquet(ledger).collect())

    first = [("a", 1, "alpha"), ("a", 2, "no alpha"), ("b", 1, "alpha")]
    assert scan(first, rules) == {("a", 1): [("word", 0)], ("a", 2): [("word", 3)], ("b", 1): [("word", 0)]}
    assert len(scans()) == 2
    more = first + [("c", 1, "alpha"), ("c", 2, "beta alpha")]
    assert scan(more, rules)[("c", 1)] == [("word", 0)]
    assert len(scans()) == 3  # the copy is not scanned again
    changed = [S.SecretRule("word", "alpha|beta", version=2)]
    assert scan(more, changed)[("c", 2)] == [("word", 0), ("word", 5)]
    assert len(scans()) == 6
    before = scans()
    scan(more, changed)
    assert scans() == before


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_and_null(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.found for r in S.find_secrets(docs, scratch_folder(spark, "ledger"), keys=["doc_id"]).collect()] == [[]] * len(rows)
