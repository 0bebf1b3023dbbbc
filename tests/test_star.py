"""The cleaned rows and the star schema against the brute-force rules."""

from __future__ import annotations

import os

import pytest

from giftledger.operators import clean as C
from giftledger.operators import star as ST
from giftledger.plans.common import read_raw
from giftledger.plans.star import build_star_schema_tables
from giftledger.sources.tables import read_table, scratch_folder
from tests import brute_force as B
from tests.conftest import data_root

CLEAN_COLUMNS = [
    "political_entity", "recipient_id", "recipient", "recipient_last_name", "recipient_first_name",
    "recipient_middle_initial", "political_party_of_recipient", "electoral_district",
    "electoral_event", "fiscal_election_date", "form_id", "financial_report",
    "part_number_of_return", "financial_report_part", "contributor_type", "contributor_name",
    "contributor_last_name", "contributor_first_name", "contributor_middle_initial",
    "contributor_city", "contributor_province", "contributor_postal_code",
    "contribution_received_date", "monetary_amount", "non_monetary_amount",
    "contribution_given_through", "leadership_contestant", "_source_file", "total_amount",
    "fiscal_year",
]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(dicts, cols):
    return sorted((tuple(d[c] for c in cols) for d in dicts), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def expected_clean(spark, raw_dir):
    raw = [r.asDict() for r in read_raw(spark, raw_dir).collect()]
    return B.clean_rows(raw)


def test_clean_filing_rows(spark, raw_dir, expected_clean):
    got = [r.asDict() for r in C.clean_filing_rows(read_raw(spark, raw_dir)).collect()]
    assert _rows(got, CLEAN_COLUMNS) == _rows(expected_clean, CLEAN_COLUMNS)


@pytest.fixture(scope="module")
def star_out(spark, raw_dir):
    out = scratch_folder(spark, "test-star")
    report = build_star_schema_tables(read_raw(spark, raw_dir), out)
    return out, report


def test_star_report_counts(star_out, expected_clean, spark, raw_dir):
    _, report = star_out
    assert report["distinct_rows"] == len(expected_clean)
    assert report["raw_rows"] == read_raw(spark, raw_dir).count()
    assert report["silver_contributions"] == len(expected_clean)


def test_contributors_dim(spark, star_out, expected_clean):
    out, _ = star_out
    best = B.smallest(expected_clean, B.contributor_key, ST.CONTRIBUTOR_ORDER)
    exp = [{"contributor_key": k, **{c: r[c] for c in ST.CONTRIBUTOR_ORDER}} for k, r in best.items()]
    cols = ["contributor_key", *ST.CONTRIBUTOR_ORDER]
    got = [r.asDict() for r in read_table(spark, out, "silver_contributors").collect()]
    assert _rows(got, cols) == _rows(exp, cols)


def test_recipients_dim(spark, star_out, expected_clean):
    out, _ = star_out
    best = B.smallest(expected_clean, lambda r: r["recipient_id"], ST.RECIPIENT_ORDER)
    exp = [{"recipient_id": k, "recipient_name": r["recipient"],
            "political_party": r["political_party_of_recipient"],
            **{c: r[c] for c in ST.RECIPIENT_ORDER}} for k, r in best.items()]
    cols = ["recipient_id", "recipient_name", "recipient_last_name", "recipient_first_name",
            "recipient_middle_initial", "political_entity", "political_party", "electoral_district"]
    got = [r.asDict() for r in read_table(spark, out, "silver_recipients").collect()]
    assert _rows(got, cols) == _rows(exp, cols)


def test_events_dim(spark, star_out, expected_clean):
    out, _ = star_out
    best = B.smallest(expected_clean, B.event_key, ST.EVENT_ORDER)
    exp = [{"electoral_event_key": k, "electoral_event": r["electoral_event"],
            "fiscal_election_date": r["fiscal_election_date"], "fiscal_year": r["fiscal_year"]}
           for k, r in best.items()]
    cols = ["electoral_event_key", "electoral_event", "fiscal_election_date", "fiscal_year"]
    got = [r.asDict() for r in read_table(spark, out, "silver_events").collect()]
    assert _rows(got, cols) == _rows(exp, cols)


def test_fact_keys_and_ids(spark, star_out, expected_clean):
    out, _ = star_out
    fact = read_table(spark, out, "silver_contributions")
    rows = fact.collect()
    ids = [r.contribution_id for r in rows]
    assert len(set(ids)) == len(ids) == len(expected_clean)
    exp_keys = sorted((B.contributor_key(r), B.event_key(r), str(r["total_amount"])) for r in expected_clean)
    got_keys = sorted((r.contributor_key, r.electoral_event_key, str(r.total_amount)) for r in rows)
    assert got_keys == exp_keys
    # every key of the fact occurs in its dimension
    contributors = read_table(spark, out, "silver_contributors")
    events = read_table(spark, out, "silver_events")
    assert fact.join(contributors, "contributor_key", "left_anti").count() == 0
    assert fact.join(events, "electoral_event_key", "left_anti").count() == 0
    assert len(fact.columns) == 16
