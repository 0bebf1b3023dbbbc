"""Dashboard datasets against DuckDB reference SQL on the sf0.01 star tables."""

from __future__ import annotations

import pytest

from giftledger.plans import dashboard as D
from tests.oracle import compare

CASES = [
    (D.top_districts, D.TOP_DISTRICTS_SQL),
    (D.party_share, D.PARTY_SHARE_SQL),
    (D.top_contributor_provinces, D.TOP_CONTRIBUTOR_PROVINCES_SQL),
    (D.multi_party_top_donors, D.MULTI_PARTY_TOP_DONORS_SQL),
    (D.contribution_distribution, D.CONTRIBUTION_DISTRIBUTION_SQL),
    (D.contribution_curve, D.CONTRIBUTION_CURVE_SQL),
    (D.party_year_comparison, D.PARTY_YEAR_COMPARISON_SQL),
    (D.district_anomalies, D.DISTRICT_ANOMALIES_SQL),
    (D.anomaly_distribution, D.ANOMALY_DISTRIBUTION_SQL),
    (D.province_by_party, D.PROVINCE_BY_PARTY_SQL),
    (D.province_top10, D.PROVINCE_TOP10_SQL),
    (D.party_province_matrix, D.PARTY_PROVINCE_MATRIX_SQL),
    (D.party_monetary_split, D.PARTY_MONETARY_SPLIT_SQL),
    (D.party_avg_vs_count, D.PARTY_AVG_VS_COUNT_SQL),
    (D.non_monetary_pct, D.NON_MONETARY_PCT_SQL),
    (D.contributor_frequency, D.CONTRIBUTOR_FREQUENCY_SQL),
    (D.repeat_vs_new, D.REPEAT_VS_NEW_SQL),
    (D.contributor_scatter, D.CONTRIBUTOR_SCATTER_SQL),
    (D.over_limit_contributors, D.OVER_LIMIT_CONTRIBUTORS_SQL),
    (D.over_limit_summary, D.OVER_LIMIT_SUMMARY_SQL),
    (D.high_total_across_parties, D.HIGH_TOTAL_ACROSS_PARTIES_SQL),
    (D.large_single_contributions, D.LARGE_SINGLE_CONTRIBUTIONS_SQL),
    (D.missing_data_large_donors, D.MISSING_DATA_LARGE_DONORS_SQL),
    (D.frequent_small_donations, D.FREQUENT_SMALL_DONATIONS_SQL),
    (D.province_year_trend, D.PROVINCE_YEAR_TREND_SQL),
    (D.donor_retention, D.DONOR_RETENTION_SQL),
    (D.early_receipts, D.EARLY_RECEIPTS_SQL),
    (D.party_years_side_by_side, D.PARTY_YEARS_SIDE_BY_SIDE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert compare(query(spark, tables), sql, tables) > 0


def test_refresh_from_gift_cube_matches_single_datasets(spark, tables):
    """Every dataset written by the refresh (which reads the pre-aggregated gift
    cube) equals the same dataset computed directly from the fact."""
    from giftledger.operators import reports as R
    from giftledger.plans.common import read_star
    from giftledger.sources.tables import read_table, scratch_folder

    star = read_star(spark, tables)
    out = scratch_folder(spark, "test-refresh")
    D.refresh_dashboard(star, out, years=[2025, 2026])
    direct = D.dashboard_datasets(read_star(spark, tables), years=[2025, 2026])
    for name, df in direct.items():
        cols = [c for c in df.columns if c != "_aggregated_at"]
        got = read_table(spark, out, name)
        assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
            map(tuple, df.select(*cols).collect()), key=str), name
    assert R.gift_cube(star.contributions, star.events, star.recipients).count() <= star.contributions.count()


def test_register_views(spark, sf001):
    from giftledger.plans.common import read_star

    names = D.register_views(read_star(spark, sf001), years=[2025], prefix="t_")
    assert "t_party_share" in names and "t_contributions" in names and len(names) == 31
    rows = spark.sql("SELECT DISTINCT fiscal_year FROM t_party_share").collect()
    assert [r.fiscal_year for r in rows] == [2025]
