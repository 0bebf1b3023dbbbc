"""Review and export datasets against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from giftledger.plans import reviews as V
from giftledger.plans.common import read_star
from tests.oracle import compare

CASES = [
    (V.entity_limit_breaches, V.ENTITY_LIMIT_BREACHES_SQL),
    (V.refund_worklist, V.REFUND_WORKLIST_SQL),
    (V.eo_disclosure_export, V.DISCLOSURE_EXPORT_SQL),
    (V.masked_top_contributors, V.MASKED_TOP_CONTRIBUTORS_SQL),
    (V.year_selection_overview, V.YEAR_SELECTION_OVERVIEW_SQL),
    (V.stored_year_selection, V.YEAR_SELECTION_OVERVIEW_SQL),
    (V.totals_as_of_load, V.TOTALS_AS_OF_LOAD_SQL),
    (V.value_counts_by_table, V.VALUE_COUNTS_BY_TABLE_SQL),
    (V.name_variants_after_cleanup, V.NAME_VARIANTS_AFTER_CLEANUP_SQL),
    (V.split_donor_review, V.SPLIT_DONOR_REVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    compare(query(spark, tables), sql, tables)


def test_stored_sets_answer_any_years(spark, tables, tmp_path):
    star = read_star(spark, tables)
    V.store_year_sets(star, str(tmp_path))
    for years in ([2024], [2023, 2025, 2026], [1900], None):
        expected = V.year_selection_overview(spark, tables, years) if years else V.year_selection_overview(
            spark, tables, [r[0] for r in star.events.select("fiscal_year").distinct().collect() if r[0] is not None])
        stored = V.overview_of_years(spark, str(tmp_path), years)
        assert stored.dtypes == expected.dtypes
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_disclosure_files_have_headers(spark, sf0001, tmp_path):
    rows = V.eo_disclosure_export(spark, sf0001, str(tmp_path / "export"))
    written = spark.read.csv(str(tmp_path / "export"), header=True)
    assert written.columns == rows.columns and written.count() == rows.count() > 0
