"""Review and export datasets over a folder of star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.functions.privacy import mask_columns
from giftledger.operators import reviews as RV
from giftledger.operators import year_sets as YS
from giftledger.operators.enrich import filter_years
from giftledger.plans import compliance, gold, names
from giftledger.plans.common import CONTRIBUTORS, RAW_TABLE, Star, read_star, run_timestamp
from giftledger.plans.sql_text import ENRICHED_CTE, FACT_CTE, mean_2dp
from giftledger.sources.tables import (
    read_table,
    remove_staged,
    scratch_folder,
    stage,
    table_path,
    write_tables,
)

REFILED_CONTRIBUTORS = "refiled_contributors"
YEAR_SUMS = "year_sums"
YEAR_DONORS = "year_donors"
RECENT_YEARS = (2025, 2026)
VALUE_COUNT_REQUESTS = (
    (CONTRIBUTORS, "contributor_province", None),
    (CONTRIBUTORS, "contributor_city", "%MONTR%"),
    (RAW_TABLE, "contributor_city", "%MONTR%"),
)


def entity_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return RV.entity_limit_breaches(s.contributions, s.events, s.recipients, s.contributors)


def refund_worklist(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return RV.refund_worklist(s.contributions, s.events, s.contributors)


def eo_disclosure_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the disclosure list as CSV files with headers to ``out_path`` (a new
    folder under the checkpoint folder when not given); returns its rows."""
    s = read_star(spark, root)
    rows, _ = stage(RV.disclosure_export(s.contributions, s.events, s.contributors, run_timestamp()),
                    "disclosure")
    rows.write.csv(out_path or scratch_folder(spark, "disclosure-export"), header=True)
    return rows


def masked_top_contributors(spark: SparkSession, root: str, years=RECENT_YEARS, reveal: bool = False) -> DataFrame:
    """The top donors of ``years`` with masked names; ranks are those of the whole year."""
    return mask_columns(filter_years(gold.top_contributors(spark, root), years), ["contributor_name"], reveal)


def year_selection_overview(spark: SparkSession, root: str, years=RECENT_YEARS) -> DataFrame:
    s = read_star(spark, root)
    return RV.year_selection_overview(s.contributions, s.events, s.recipients, s.contributors, years)


def store_year_sets(star: Star, out_root: str) -> None:
    """Write the two tables from which ``overview_of_years`` answers any choice of years."""
    numbered, path = stage(YS.numbered_donors(star.contributions, star.events, star.recipients, star.contributors),
                           "numbered-donors")
    write_tables([
        (YS.year_sums(numbered), table_path(out_root, YEAR_SUMS), {"layout": ["fiscal_year"], "bounded": True}),
        (YS.year_donors(numbered), table_path(out_root, YEAR_DONORS), {"layout": ["fiscal_year"], "tiebreak": "bucket"}),
    ])
    remove_staged(numbered.sparkSession, path)


def overview_of_years(spark: SparkSession, stored_root: str, years) -> DataFrame:
    """Pooled figures for ``years`` from the tables of ``store_year_sets``; no contribution is read."""
    return YS.pooled_overview(read_table(spark, stored_root, YEAR_SUMS), read_table(spark, stored_root, YEAR_DONORS), years)


def stored_year_selection(spark: SparkSession, root: str, years=RECENT_YEARS) -> DataFrame:
    """Store the donor sets of all years in a new folder, then pool ``years`` from them."""
    stored = scratch_folder(spark, "year-sets")
    store_year_sets(read_star(spark, root), stored)
    return overview_of_years(spark, stored, years)


def totals_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return RV.totals_as_of_load(s.contributions, s.events, s.recipients)


def value_counts_by_table(spark: SparkSession, root: str, requests=VALUE_COUNT_REQUESTS) -> DataFrame:
    return RV.value_counts_by_table({t: read_table(spark, root, t) for t, _, _ in requests}, requests)


def name_variants_after_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return RV.name_variants_after_cleanup(read_table(spark, root, REFILED_CONTRIBUTORS))


def split_donor_review(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return RV.split_donor_review(s.contributions, s.events, read_table(spark, root, REFILED_CONTRIBUTORS))


# --- DuckDB reference SQL (default parameters) ------------------------------------------------

ENTITY_LIMIT_BREACHES_SQL = f"""
WITH {ENRICHED_CTE},
g AS (
  SELECT contributor_key, any_value(contributor_name) AS contributor_name, political_party, fiscal_year,
         CASE WHEN political_entity = 'Registered parties' THEN 'party' ELSE 'local' END AS limit_class,
         CAST(sum(total_amount) AS DECIMAL(24,2)) AS class_total,
         CAST(1750.00 + 25.00 * (fiscal_year - 2025) AS DECIMAL(14,2)) AS annual_limit
  FROM fd
  WHERE political_party IS NOT NULL AND fiscal_year IS NOT NULL
    AND political_entity IN ('Registered parties', 'Electoral district associations', 'Candidates',
                             'Nomination contestants')
  GROUP BY contributor_key, political_party, fiscal_year, limit_class
)
SELECT *, class_total - annual_limit AS amount_over_limit FROM g WHERE class_total > annual_limit
"""

REFUND_WORKLIST_SQL = f"""
WITH {ENRICHED_CTE},
owed AS (SELECT contributor_key, fiscal_year, refund_amount FROM ({compliance.COMPLIANCE_FLAGS_SQL})
         WHERE cap_status = 'over_cap'),
g AS (
  SELECT fd.*, owed.refund_amount - coalesce(sum(monetary_amount) OVER (
           PARTITION BY fd.contributor_key, fd.fiscal_year
           ORDER BY contribution_received_date DESC NULLS LAST, contribution_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS owed_before
  FROM fd JOIN owed ON fd.contributor_key = owed.contributor_key
                   AND fd.fiscal_year IS NOT DISTINCT FROM owed.fiscal_year
  WHERE monetary_amount > 0
)
SELECT contribution_id, contributor_key, contributor_name, fiscal_year, recipient_id,
       contribution_received_date, monetary_amount, least(monetary_amount, owed_before) AS gift_refund,
       owed_before >= monetary_amount AS is_full_refund
FROM g WHERE owed_before > 0
"""

DISCLOSURE_EXPORT_SQL = f"""
SELECT f.contributor_key, d.contributor_last_name, f.contributor_type, f.contributor_city,
       f.contributor_province, f.contributor_postal_code, f.fiscal_year, f.total_donated_amount,
       f.is_eo_reportable, f.cap_status
FROM ({compliance.COMPLIANCE_FLAGS_SQL}) f
LEFT JOIN silver_contributors d ON f.contributor_key = d.contributor_key
WHERE f.is_eo_reportable
"""

MASKED_TOP_CONTRIBUTORS_SQL = f"""
SELECT * REPLACE (CASE WHEN contributor_name IS NOT NULL THEN '*****' END AS contributor_name)
FROM ({gold.TOP_CONTRIBUTORS_SQL}) WHERE fiscal_year IN (2025, 2026)
"""

YEAR_SELECTION_OVERVIEW_SQL = f"""
WITH {ENRICHED_CTE},
s AS (SELECT * FROM fd WHERE fiscal_year IN (2025, 2026)),
g AS (
  SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS label, * FROM s
  UNION ALL SELECT 'year', CAST(fiscal_year AS VARCHAR), * FROM s
  UNION ALL SELECT 'party', political_party, * FROM s
  UNION ALL SELECT 'contributor_type', contributor_type, * FROM s
)
SELECT level, label, sum(monetary_amount) AS total_monetary, sum(total_amount) AS total_amount,
       count(*) AS contribution_count, count(DISTINCT contributor_key) AS unique_contributors,
       {mean_2dp('sum(monetary_amount)', 'count(monetary_amount)')} AS avg_contribution
FROM g GROUP BY level, label
"""

TOTALS_AS_OF_LOAD_SQL = f"""
WITH {FACT_CTE},
l AS (SELECT _ingested_at AS loaded_at, political_party, fiscal_year, count(*) AS added_count,
             sum(total_amount) AS added_amount
      FROM f GROUP BY ALL)
SELECT l.*, count(*) AS contribution_count, sum(f.total_amount) AS total_amount,
       count(DISTINCT f.contributor_key) AS unique_contributors
FROM l JOIN f ON f._ingested_at <= l.loaded_at
             AND f.political_party IS NOT DISTINCT FROM l.political_party
             AND f.fiscal_year IS NOT DISTINCT FROM l.fiscal_year
GROUP BY ALL
"""

VALUE_COUNTS_BY_TABLE_SQL = """
SELECT 'silver_contributors' AS table_name, 'contributor_province' AS column_name,
       CAST(NULL AS VARCHAR) AS pattern, contributor_province AS value, count(*) AS value_count
FROM silver_contributors GROUP BY contributor_province
UNION ALL
SELECT 'silver_contributors', 'contributor_city', '%MONTR%', contributor_city, count(*)
FROM silver_contributors WHERE contributor_city LIKE '%MONTR%' GROUP BY contributor_city
UNION ALL
SELECT 'filing_rows', 'contributor_city', '%MONTR%', contributor_city, count(*)
FROM filing_rows WHERE contributor_city LIKE '%MONTR%' GROUP BY contributor_city
"""

_CLEANED_SQL = names.STANDARDIZED_CONTRIBUTORS_SQL.replace(CONTRIBUTORS, REFILED_CONTRIBUTORS)

NAME_VARIANTS_AFTER_CLEANUP_SQL = f"""
SELECT c.contributor_name AS normalized, count(DISTINCT r.contributor_name) AS variations,
       count(DISTINCT r.contributor_name) - 1 AS variations_resolved, count(*) AS donor_count,
       list_sort(list(DISTINCT r.contributor_name) FILTER (WHERE r.contributor_name IS NOT NULL)) AS examples
FROM ({_CLEANED_SQL}) c JOIN refiled_contributors r ON c.contributor_key = r.contributor_key
GROUP BY c.contributor_name HAVING count(DISTINCT r.contributor_name) > 1
"""

SPLIT_DONOR_REVIEW_SQL = f"""
WITH p AS (
  SELECT contributor_key, contributor_last_name AS last_name, contributor_first_name AS first_name
  FROM ({_CLEANED_SQL})
  WHERE trim(contributor_last_name) <> '' AND trim(contributor_first_name) <> ''
  QUALIFY count(*) OVER (PARTITION BY contributor_last_name, contributor_first_name) > 1
),
g AS (
  SELECT last_name, first_name, fiscal_year, list_sort(list(p.contributor_key)) AS donor_keys,
         sum(total_donated_amount) AS combined_total, max(total_donated_amount) AS largest_single_total
  FROM ({compliance.DONOR_YEAR_TOTALS_SQL}) t JOIN p ON t.contributor_key = p.contributor_key
  GROUP BY last_name, first_name, fiscal_year
)
SELECT *, CASE WHEN combined_total > 3425 THEN 'over_cap' WHEN combined_total = 3425 THEN 'at_cap'
               WHEN combined_total >= {compliance.DEFAULT_RULES.approaching_floor} THEN 'approaching_cap'
               ELSE 'under_cap' END AS combined_cap_status,
       coalesce(combined_total > 3425 AND largest_single_total <= 3425, false) AS hidden_over_cap
FROM g
"""
