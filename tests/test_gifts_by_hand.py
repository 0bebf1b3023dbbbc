"""A few made-up gifts with results worked out by hand, at and around the thresholds."""

from __future__ import annotations

from decimal import Decimal

import pytest

from giftledger.operators import reports as R
from giftledger.operators import reviews as RV

# (id, donor, recipient, event, date, monetary amount); recipient 1 is the party, 2 and 3 are local
GIFTS = [
    (1, "a", 1, "e25", "2025-03-01", "3000.00"),
    (2, "a", 1, "e25", "2025-05-01", "400.00"),
    (3, "a", 1, "e25", "2025-06-01", "100.00"),
    (4, "b", 2, "e25", "2025-01-01", "900.00"),
    (5, "b", 3, "e25", "2025-01-02", "900.00"),
    (6, "c", 1, "e25", "2025-01-01", "1750.00"),
    (7, "c", 2, "e25", "2025-01-01", "1000.00"),
    (8, "c", 1, "e26", "2026-01-01", "200.00"),
    (9, "d", 1, "e26", "2026-01-01", "200.01"),
]


@pytest.fixture(scope="module")
def star(spark):
    gifts = spark.createDataFrame(GIFTS, "contribution_id bigint, contributor_key string, recipient_id int, "
                                  "electoral_event_key string, day string, amount string")
    gifts = gifts.selectExpr(
        "*", "CAST(day AS DATE) AS contribution_received_date", "CAST(amount AS DECIMAL(12,2)) AS monetary_amount",
        "CAST(0 AS DECIMAL(12,2)) AS non_monetary_amount", "CAST(amount AS DECIMAL(13,2)) AS total_amount",
        "CASE WHEN contribution_id < 6 THEN TIMESTAMP'2026-01-01' ELSE TIMESTAMP'2026-02-01' END AS _ingested_at")
    events = spark.createDataFrame([("e25", 2025), ("e26", 2026)], "electoral_event_key string, fiscal_year int")
    recipients = spark.createDataFrame(
        [(1, "P", None, "Registered parties"), (2, "P", "North", "Candidates"),
         (3, "P", "North", "Electoral district associations")],
        "recipient_id int, political_party string, electoral_district string, political_entity string")
    donors = spark.createDataFrame(
        [(k, "Individuals", k.upper(), k.upper(), "ON", "X", "Y") for k in "abcd"],
        "contributor_key string, contributor_type string, contributor_name string, contributor_last_name string, "
        "contributor_province string, contributor_city string, contributor_postal_code string")
    return {"contributions": gifts, "events": events, "recipients": recipients, "contributors": donors}


def without(star, *names):
    return {k: v for k, v in star.items() if k not in names}


def test_newest_gifts_are_refunded_first(star):
    rows = RV.refund_worklist(**without(star, "recipients")).collect()
    assert [(r.contribution_id, r.gift_refund, r.is_full_refund) for r in rows] == [(3, Decimal("75.00"), False)]


def test_local_entities_share_one_limit(star):
    rows = RV.entity_limit_breaches(**star).collect()
    assert sorted((r.contributor_key, r.limit_class, r.amount_over_limit) for r in rows) == [
        ("a", "party", Decimal("1750.00")), ("b", "local", Decimal("50.00"))]


def test_disclosure_starts_above_the_threshold(star):
    rows = RV.disclosure_export(**without(star, "recipients"), run_ts=None).collect()
    assert ("d", 2026) in {(r.contributor_key, r.fiscal_year) for r in rows}
    assert ("c", 2026) not in {(r.contributor_key, r.fiscal_year) for r in rows}


def test_donor_of_two_loads_counts_once(star):
    rows = RV.totals_as_of_load(**without(star, "contributors")).where("fiscal_year = 2025").orderBy("loaded_at").collect()
    assert [(r.added_count, r.contribution_count, r.unique_contributors) for r in rows] == [(5, 5, 2), (2, 7, 3)]


def test_overview_without_gifts_has_one_row(star):
    rows = RV.year_selection_overview(**star, years=[1999]).collect()
    assert [(r.level, r.contribution_count, r.total_amount) for r in rows] == [("all", 0, None)]


def test_years_side_by_side_and_retention(star):
    inputs = R.ReportInputs(**star)
    assert [(r.fiscal_year, r.change_amount) for r in R.party_year_comparison(inputs).orderBy("fiscal_year").collect()] == [
        (2025, None), (2026, Decimal("-7649.99"))]
    assert [(r.donor_count, r.retained_count) for r in R.donor_retention(inputs).orderBy("fiscal_year").collect()] == [
        (3, 1), (2, None)]


def test_district_anomalies_at_the_average(star):
    row = R.district_anomalies(R.ReportInputs(**star)).first()
    assert (row.total_amount, row.unique_contributors, row.avg_per_contributor, row.anomaly_flag) == (
        Decimal("2800.00"), 2, Decimal("1400.00"), "Normal")
