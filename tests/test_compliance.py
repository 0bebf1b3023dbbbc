"""Compliance datasets against DuckDB reference SQL on the sf0.01 star tables."""

from __future__ import annotations

import pytest

from giftledger.plans import compliance as C
from tests.oracle import compare

CASES = [
    (C.donor_year_totals, C.DONOR_YEAR_TOTALS_SQL),
    (C.identity_flags, C.IDENTITY_FLAGS_SQL),
    (C.compliance_flags, C.COMPLIANCE_FLAGS_SQL),
    (C.eo_disclosure_list, C.DISCLOSURE_LIST_SQL),
    (C.cap_summary, C.CAP_SUMMARY_SQL),
    (C.flag_counts, C.FLAG_COUNTS_SQL),
    (C.flag_priority, C.FLAG_PRIORITY_SQL),
    (C.cap_trend, C.CAP_TREND_SQL),
    (C.ineligible_contributions, C.INELIGIBLE_SQL),
    (C.compliance_checks, C.COMPLIANCE_CHECKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert compare(query(spark, tables), sql, tables) > 0


def test_quality_log_matches_reference_sql(spark, tables):
    from giftledger.plans import quality_log

    log = quality_log.quality_log_append(spark, tables)
    assert log.columns[:6] == list(quality_log.LOG_REPORT_COLUMNS)
    assert compare(log, quality_log.QUALITY_LOG_SQL, tables) == 17


def test_compliance_flags_from_gift_cube_match(spark, tables):
    """Donor-year totals read from the pre-aggregated gift cube equal those from the fact."""
    from giftledger.operators import compliance as CPO
    from giftledger.operators.reports import gift_cube
    from giftledger.plans.common import read_star, run_timestamp

    s = read_star(spark, tables)
    ts = run_timestamp()
    cube = gift_cube(s.contributions, s.events, s.recipients)
    a = CPO.compliance_flags(s.contributions, s.events, s.contributors, ts)
    b = CPO.compliance_flags(s.contributions, s.events, s.contributors, ts, cube=cube)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
