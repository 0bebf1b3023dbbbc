"""Donor-name clean-up, variants and metrics against brute-force rules on sf0.01 and odd."""

from __future__ import annotations

import os
import re

import pytest

from giftledger.operators import names as NM
from giftledger.sources.tables import read_table
from tests.conftest import data_root

WS = r"[ \t\n\x0b\f\r]"


def present(v):
    return v is not None and v.strip(" ") != ""


def clean_alpha(v):
    return re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", v).strip(" ").upper() if present(v) else v


def clean_initial(v):
    return re.sub(r"[^A-Za-z]", "", v).upper() if present(v) else None


def collapse(v):
    return re.sub(WS + "+", " ", v).strip(" ")


def reduced(name):
    return None if name is None else collapse(re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", name)).upper()


def full_name(first, middle, last, name):
    if present(first) and present(last):
        return collapse(" ".join(p for p in (first, middle, last) if p is not None))
    return reduced(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def donors(spark, request):
    return read_table(spark, os.path.join(data_root(), request.param), "silver_contributors")


def test_standardize_contributors(donors):
    got = {r.contributor_key: r for r in NM.standardize_contributors(donors).collect()}
    rows = donors.collect()
    assert len(got) == len(rows)
    for r in rows:
        f, m, l = (clean_alpha(r.contributor_first_name), clean_initial(r.contributor_middle_initial),
                   clean_alpha(r.contributor_last_name))
        g = got[r.contributor_key]
        assert (g.contributor_first_name, g.contributor_middle_initial, g.contributor_last_name) == (f, m, l)
        assert g.contributor_name == full_name(f, m, l, r.contributor_name)
        pc = r.contributor_postal_code
        assert g.contributor_postal_code == (None if pc is None else re.sub(WS, "", pc).upper())
        assert (g.contributor_city, g.contributor_province, g.contributor_type) == (
            r.contributor_city, r.contributor_province, r.contributor_type)


def test_name_variants(donors):
    groups = {}
    for r in donors.collect():
        if r.contributor_name is None:
            continue
        norm = full_name(r.contributor_first_name, r.contributor_middle_initial,
                         r.contributor_last_name, r.contributor_name)
        groups.setdefault(norm, set()).add(r.contributor_name)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.normalized: list(r.examples) for r in NM.name_variants(donors).collect()}
    assert got == expected
