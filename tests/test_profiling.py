"""Profiles and cleaning-rule previews against DuckDB reference SQL on raw sf0.01 tables."""

from __future__ import annotations

import pytest

from giftledger.plans import profiling as PF
from tests.oracle import compare

CASES = [
    (PF.table_shape, PF.TABLE_SHAPE_SQL, None),
    (PF.distinct_values, PF.DISTINCT_VALUES_SQL, None),
    (PF.blank_counts, PF.BLANK_COUNTS_SQL, None),
    (PF.duplicate_stats, PF.DUPLICATE_STATS_SQL, None),
    (PF.key_cardinality, PF.KEY_CARDINALITY_SQL, None),
    (PF.lowest_values, PF.LOWEST_VALUES_SQL, None),
    (PF.non_numeric_values, PF.NON_NUMERIC_VALUES_SQL, None),
    (PF.province_counts, PF.PROVINCE_COUNTS_SQL, None),
    (PF.montreal_city_counts, PF.MONTREAL_CITY_COUNTS_SQL, None),
    (PF.find_values, PF.FIND_VALUES_SQL, None),
    (PF.party_spelling_values, PF.PARTY_SPELLING_VALUES_SQL, None),
    (PF.encoding_artifacts, PF.ENCODING_ARTIFACT_COUNTS_SQL,
     ["table_name", "column_name", "marker", "row_count"]),
    (PF.strip_bom, PF.STRIP_BOM_SQL, None),
    (PF.replace_garbled_literals, PF.REPLACE_GARBLED_LITERALS_SQL, None),
    (PF.canonicalize_party_labels, PF.CANONICAL_PARTY_LABELS_SQL, None),
    (PF.repair_montreal_variants, PF.MONTREAL_VARIANTS_SQL, None),
    (PF.standardize_province, PF.STANDARDIZE_PROVINCE_SQL, None),
    (PF.normalize_postal_code, PF.NORMALIZE_POSTAL_CODE_SQL, None),
    (PF.nullify_sentinels, PF.NULLIFY_SENTINELS_SQL, None),
    (PF.parse_dates, PF.PARSE_DATES_SQL, None),
    (PF.parse_amounts, PF.PARSE_AMOUNTS_SQL, None),
]


@pytest.mark.parametrize("query,sql,columns", CASES, ids=[q.__name__ for q, _, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql, columns):
    assert compare(query(spark, tables), sql, tables, columns) > 0


def test_encoding_artifact_examples(spark, tables):
    rows = PF.encoding_artifacts(spark, tables).collect()
    assert rows
    for r in rows:
        assert 1 <= len(r.examples) <= min(5, r.row_count)
        assert len(set(r.examples)) == len(r.examples)
        assert all(r.marker in e for e in r.examples)
