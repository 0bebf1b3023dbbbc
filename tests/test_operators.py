"""Operators on small hand-made star tables (all donors and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from giftledger.operators import compliance as CP
from giftledger.operators import reports as RP
from giftledger.operators import summaries as A
from giftledger.operators.clean import drop_exact_duplicates
from giftledger.schemas import SOURCE_COLUMNS

FACT = ("contribution_id long, recipient_id int, contributor_key string, electoral_event_key string, "
        "contribution_received_date date, monetary_amount decimal(12,2), "
        "non_monetary_amount decimal(12,2), total_amount decimal(13,2)")


def fact(spark, rows):
    """rows: (id, recipient, donor, event, monetary, non_monetary)."""
    out = []
    for i, r, d, e, m, n in rows:
        m = Decimal(m) if m is not None else None
        n = Decimal(n) if n is not None else None
        out.append((i, r, d, e, dt.date(2025, 5, 1), m, n, (m or Decimal(0)) + (n or Decimal(0))))
    return spark.createDataFrame(out, FACT)


@pytest.fixture
def events(spark):
    return spark.createDataFrame([("e25", 2025), ("e26", 2026), ("enull", None)],
                                 "electoral_event_key string, fiscal_year int")


@pytest.fixture
def recipients(spark):
    return spark.createDataFrame(
        [(1, "Party A", "D1", "Candidates"), (2, "Party B", None, "Registered parties"),
         (3, "Party A", "D2", "Candidates"), (None, "Ghost", None, None)],
        "recipient_id int, political_party string, electoral_district string, political_entity string")


def test_mean_rounds_half_up_once(spark, events, recipients):
    f = fact(spark, [(1, 1, "d", "e25", "1.00", "0"), (2, 1, "d", "e25", "1.01", "0"),
                     (3, 1, "d", "e25", None, "0")])
    enriched = f.join(events, "electoral_event_key").join(recipients, "recipient_id", "left")
    row = A.by_party(enriched).first()
    assert row.contribution_count == 3
    assert row.total_monetary == Decimal("2.01")
    assert row.avg_contribution == Decimal("1.01")


def test_top_contributors_break_ties_by_key(spark):
    rows = [(f"k{i:03d}", 2025, Decimal("10.00")) for i in range(101)]
    df = spark.createDataFrame(rows, "contributor_key string, fiscal_year int, total_amount decimal(14,2)")
    top = A.top_per_year(df, 100).orderBy("rank_in_year").collect()
    assert len(top) == 100
    assert [r.contributor_key for r in top] == [f"k{i:03d}" for i in range(100)]
    assert [r.rank_in_year for r in top] == list(range(1, 101))


def test_reconcile_tolerance(spark):
    party = spark.createDataFrame([(2025, Decimal("100.01")), (2026, Decimal("100.02")),
                                   (None, Decimal("5.00"))], "fiscal_year int, total_amount decimal(14,2)")
    year = spark.createDataFrame([(2025, Decimal("100.00")), (2026, Decimal("100.00")),
                                  (2027, Decimal("1.00"))], "fiscal_year int, total_amount decimal(14,2)")
    rows = {r.fiscal_year: r.passed for r in A.reconcile_totals(party, year).collect()}
    assert rows == {2025: True, 2026: False}


def test_donor_year_totals_and_flags(spark, events):
    f = fact(spark, [(i, 1 + i % 3, "small", "e25", "49.99", "0") for i in range(11)]
             + [(100, None, "twoplusnull", "e25", "10.00", "0"), (101, 1, "twoplusnull", "e25", "10", "0"),
                (102, 2, "twoplusnull", "e25", "10", "0")])
    totals = {r.contributor_key: r for r in CP.donor_year_totals(f, events).collect()}
    assert totals["small"].contribution_count == 11
    assert totals["small"].distinct_recipients == 3
    assert totals["twoplusnull"].distinct_recipients == 2
    flagged = CP.apply_amount_rules(CP.donor_year_totals(f, events))
    rows = {r.contributor_key: r for r in flagged.collect()}
    assert rows["small"].is_structuring_pattern and rows["small"].is_multi_recipient
    assert not rows["twoplusnull"].is_multi_recipient


def test_shared_address(spark):
    donors = spark.createDataFrame(
        [("a", "Ann", "K1", "OTTAWA"), ("b", "Bob", "K1", "OTTAWA"), ("c", "Cy", "K2", "OTTAWA"),
         ("d", "Cy", "K2", "OTTAWA"), ("e", "Eve", None, None), ("f", "Fay", None, None),
         ("g", None, "K3", "X"), ("h", "Hal", "K3", "X")],
        "contributor_key string, contributor_name string, contributor_postal_code string, contributor_city string")
    donors = donors.withColumns({"contributor_province": F.lit("ON"),
                                 "contributor_first_name": F.lit("x"), "contributor_last_name": F.lit("y")})
    got = {r.contributor_key: r.is_shared_address for r in CP.identity_flags(donors).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": True, "f": True,
                   "g": False, "h": False}


def test_federal_limit_reports(spark, events, recipients):
    donors = spark.createDataFrame([("d", "Donor D", "ON", "OTTAWA", "K1")],
                                   "contributor_key string, contributor_name string, contributor_province string, "
                                   "contributor_city string, contributor_postal_code string")
    f = fact(spark, [(1, 1, "d", "e25", "1760.00", "0"), (2, 1, "d", "e26", "1760.00", "0")]
             + [(10 + i, 2, "s", "e25", "99.99", "0") for i in range(10)]
             + [(30 + i, 3, "n", "e25", "99.99", "0") for i in range(9)])
    inp = RP.ReportInputs(f, donors, recipients, events)
    over = RP.over_limit_contributors(inp).collect()
    assert [(r.fiscal_year, r.amount_over_limit, r.annual_limit) for r in over] == [
        (2025, Decimal("10.00"), Decimal("1750.00"))]
    small = RP.frequent_small_donations(inp).collect()
    assert [(r.contributor_key, r.contribution_count, r.avg_amount) for r in small] == [
        ("s", 10, Decimal("99.99"))]
    summary = RP.over_limit_summary(inp).first()
    assert summary.over_limit_count == 1 and summary.total_over_limit == Decimal("10.00")


def test_over_limit_summary_empty(spark, events, recipients):
    donors = spark.createDataFrame([], "contributor_key string, contributor_name string")
    inp = RP.ReportInputs(fact(spark, [(1, 1, "d", "e25", "5.00", "0")]), donors, recipients, events)
    row = RP.over_limit_summary(inp).first()
    assert (row.over_limit_count, row.max_over_limit, row.total_over_limit) == (0, None, None)


def test_distribution_ranges(spark, events):
    f = fact(spark, [(1, 1, "d", "e25", "200.00", "0"), (2, 1, "d", "e25", "199.99", "0"),
                     (3, 1, "d", "e25", "-0.01", "0")])
    inp = RP.ReportInputs(f, None, None, events)
    got = {r.amount_range: r.contribution_count for r in RP.contribution_distribution(inp).collect()}
    assert got == {"200-400": 1, "0-200": 1, "-200-0": 1}


def test_exact_duplicates_keep_smallest_lineage(spark):
    base = {c: "x" for c in SOURCE_COLUMNS}
    rows = [dict(base, _source_file="b.csv", _ingested_at=dt.datetime(2026, 1, 2)),
            dict(base, _source_file="a.csv", _ingested_at=dt.datetime(2026, 1, 3)),
            dict(base, recipient="x ", _source_file="c.csv", _ingested_at=dt.datetime(2026, 1, 1))]
    schema = ", ".join(f"{c} string" for c in SOURCE_COLUMNS) + ", _source_file string, _ingested_at timestamp"
    df = spark.createDataFrame([tuple(r[c] for c in (*SOURCE_COLUMNS, "_source_file", "_ingested_at"))
                                for r in rows], schema)
    got = sorted((r.recipient, r._source_file) for r in drop_exact_duplicates(df).collect())
    assert got == [("x", "a.csv"), ("x ", "c.csv")]


def test_reconcile_reports_missing_years_when_asked(spark):
    party = spark.createDataFrame([(2025, Decimal("1.00"))], "fiscal_year int, total_amount decimal(14,2)")
    year = spark.createDataFrame([(2025, Decimal("1.00")), (2026, Decimal("2.00"))],
                                 "fiscal_year int, total_amount decimal(14,2)")
    rows = {r.fiscal_year: r.passed for r in A.reconcile_totals(party, year, include_missing=True).collect()}
    assert rows == {2025: True, 2026: False}


def test_optional_repairs(spark):
    from giftledger.operators.clean import apply_optional_repairs

    # made-up garbled spellings
    df = spark.createDataFrame([("Bloc QuÃ©bÃ©cois", "QuÃ©bec", "montr?al")],
                               "political_party_of_recipient string, electoral_district string, contributor_city string")
    df = df.withColumns({"recipient": F.lit(None).cast("string"), "recipient_last_name": F.lit(None).cast("string"),
                         "electoral_event": F.lit(None).cast("string")})
    row = apply_optional_repairs(df, literals=True, party_labels=True, montreal=True).first()
    assert (row.political_party_of_recipient, row.electoral_district, row.contributor_city) == (
        "Bloc Québécois", "Québec", "MONTRÉAL")
    assert apply_optional_repairs(df).first().contributor_city == "montr?al"


def test_distinct_count_over(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 1), ("c", "x", 1), ("d", None, None),
                                ("e", "z", None), ("f", None, 2)], "k string, v string, g int")
    got = {r.k: r.n for r in CP.distinct_count_over(df, "v", ["g"], "n").collect()}
    assert got == {"a": 2, "b": 2, "c": 2, "d": 1, "e": 1, "f": 0}


def test_repair_guard_and_all_string_columns(spark):
    from giftledger.operators.clean import repair_text_columns

    # made-up damage: é garbled once in two columns
    df = spark.createDataFrame([("QuÃ©bec", "CafÃ©", 1)], "a string, b string, n int")
    row = repair_text_columns(df, columns=None).first()
    assert (row.a, row.b, row.n) == ("Québec", "Café", 1)
