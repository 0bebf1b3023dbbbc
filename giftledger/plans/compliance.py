"""Star schema → compliance flags and the disclosure list, with five checks.

The flags are written once; the disclosure list, the checks and the
exposure figure all read the written table instead of recomputing the plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_RULES, ComplianceRules
from giftledger.operators import compliance as CP
from giftledger.operators import enrich as E
from giftledger.operators import quality as Q
from giftledger.plans.common import QUALITY_LOG, Star, log, read_star, run_timestamp
from giftledger.plans.sql_text import ENRICHED_CTE, mean_2dp
from giftledger.sources.tables import read_log, read_table, scratch_folder, table_path, write_table

FLAGS_TABLE = "compliance_flags"
DISCLOSURE_TABLE = "eo_disclosure_list"
PHASE = "phase_4"


def compliance_checks_for(spark: SparkSession, flags: DataFrame, disclosure: DataFrame,
                          rules: ComplianceRules = DEFAULT_RULES) -> list:
    n = CP.compliance_check_counts(flags, disclosure, rules)
    threshold = f"{rules.disclosure_threshold:.2f}"
    return [
        Q.Check("compliance_flags has rows", n["flag_rows"] > 0, f"{n['flag_rows']:,} rows"),
        Q.Check("eo_disclosure_list has rows", n["disclosure_rows"] > 0,
                f"{n['disclosure_rows']:,} rows"),
        Q.check_no_rows("All over_cap donors have refund_amount > 0", n["bad_refund"],
                        "over_cap rows with refund <= 0"),
        Q.check_no_rows(f"No eo_disclosure rows <= ${threshold}", n["low_disclosure"],
                        f"rows with total <= {threshold}"),
        Q.check_no_rows("No NULL cap_status", n["null_status"], "rows with NULL cap_status"),
    ]


def run_compliance_stage(star: Star, out_root: str, log_path: str | None,
                         run_ts: _dt.datetime | None = None,
                         rules: ComplianceRules = DEFAULT_RULES,
                         raise_on_failure: bool = True,
                         cube: DataFrame | None = None) -> DataFrame:
    """Write compliance_flags and eo_disclosure_list, log five checks, fail after logging.

    ``cube``, when given, is the pre-aggregated gift table the donor-year
    totals read instead of the fact.
    """
    spark = star.contributions.sparkSession
    ts = run_ts or run_timestamp()
    started = _dt.datetime.now(_dt.timezone.utc)
    flags = CP.compliance_flags(star.contributions, star.events, star.contributors, ts, rules, cube)
    write_table(flags, table_path(out_root, FLAGS_TABLE), layout=["fiscal_year", "cap_status"],
                tiebreak="contributor_key")
    written = read_table(spark, out_root, FLAGS_TABLE)
    write_table(CP.disclosure_list(written), table_path(out_root, DISCLOSURE_TABLE),
                layout=["fiscal_year"], tiebreak="contributor_key")
    disclosure = read_table(spark, out_root, DISCLOSURE_TABLE)
    exposure = CP.over_cap_exposure(written).first()[0]
    log.info("compliance written to %s; over-cap refund exposure %s", out_root, exposure)
    checks = compliance_checks_for(spark, written, disclosure, rules)
    return Q.run_checks(spark, checks, PHASE, log_path, started.isoformat(), raise_on_failure)


# --- named datasets over a folder of star tables ------------------------------------

def _flags(spark: SparkSession, root: str, rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    s = read_star(spark, root)
    return CP.compliance_flags(s.contributions, s.events, s.contributors, run_timestamp(), rules)


def donor_year_totals(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return CP.donor_year_totals(s.contributions, s.events)


def identity_flags(spark: SparkSession, root: str) -> DataFrame:
    return CP.identity_flags(read_star(spark, root).contributors)


def compliance_flags(spark: SparkSession, root: str) -> DataFrame:
    return CP.order_by_severity(_flags(spark, root))


def eo_disclosure_list(spark: SparkSession, root: str) -> DataFrame:
    return CP.disclosure_list(_flags(spark, root)).orderBy(F.col("total_donated_amount").desc())


def cap_summary(spark: SparkSession, root: str) -> DataFrame:
    return CP.cap_summary(_flags(spark, root))


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    flags = CP.compliance_flags(s.contributions, s.events, s.contributors, run_timestamp())
    return CP.flag_counts(CP.identity_flags(s.contributors), flags)


def compliance_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the compliance stage into a new folder; returns the logged check rows."""
    out = scratch_folder(spark, "compliance")
    log_path = table_path(out, QUALITY_LOG)
    try:
        run_compliance_stage(read_star(spark, root), out, log_path)
    except Q.ChecksFailed as failure:
        log.warning("compliance stage failed after logging its checks: %s", failure)
    return read_log(spark, log_path)


def flag_priority(spark: SparkSession, root: str) -> DataFrame:
    return CP.flag_priority(_flags(spark, root))


def cap_trend(spark: SparkSession, root: str) -> DataFrame:
    return CP.cap_trend(_flags(spark, root))


def ineligible_contributions(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    fact = E.fact_with_year_party(
        s.contributions, s.events, s.recipients,
        ["contribution_id", "contributor_key", "total_amount"], attrs=("political_party",))
    fact = E.with_contributor_of_gifts(fact, s.contributors, ["contributor_type"])
    return CP.ineligible_contributions(fact)


# --- DuckDB reference SQL (default rules) ---------------------------------------------------

DONOR_YEAR_TOTALS_SQL = f"""
WITH f AS (
  SELECT c.*, e.fiscal_year FROM silver_contributions c
  LEFT JOIN silver_events e ON c.electoral_event_key = e.electoral_event_key
)
SELECT contributor_key, fiscal_year,
       CAST(sum(monetary_amount) AS DECIMAL(14,2)) AS total_donated_amount,
       count(*) AS contribution_count,
       CAST({mean_2dp('sum(monetary_amount)', 'count(monetary_amount)')} AS DECIMAL(14,2))
         AS avg_contribution_amount,
       CAST(count(DISTINCT recipient_id) AS INTEGER) AS distinct_recipients
FROM f GROUP BY contributor_key, fiscal_year
"""

IDENTITY_FLAGS_SQL = """
WITH a AS (
  SELECT contributor_postal_code AS p, contributor_city AS c,
         count(DISTINCT contributor_name) > 1 AS shared
  FROM silver_contributors GROUP BY 1, 2
)
SELECT d.contributor_key,
       coalesce(trim(d.contributor_province), '') <> ''
         AND upper(trim(d.contributor_province)) <> 'ON' AS is_non_ontario,
       coalesce(trim(d.contributor_province), '') = '' AS is_province_unknown,
       coalesce(trim(d.contributor_first_name), '') = ''
         AND coalesce(trim(d.contributor_last_name), '') = '' AS is_missing_name,
       coalesce(a.shared, false) AS is_shared_address
FROM silver_contributors d
LEFT JOIN a ON d.contributor_postal_code IS NOT DISTINCT FROM a.p
           AND d.contributor_city IS NOT DISTINCT FROM a.c
"""

COMPLIANCE_FLAGS_SQL = f"""
WITH t AS ({DONOR_YEAR_TOTALS_SQL}),
i AS ({IDENTITY_FLAGS_SQL})
SELECT t.contributor_key, d.contributor_name, d.contributor_type, d.contributor_province,
       d.contributor_postal_code, d.contributor_city, t.fiscal_year, t.total_donated_amount,
       t.contribution_count, t.avg_contribution_amount, t.distinct_recipients,
       CASE WHEN t.total_donated_amount > 3425.00 THEN 'over_cap'
            WHEN t.total_donated_amount = 3425.00 THEN 'at_cap'
            WHEN t.total_donated_amount >= 3000.00 THEN 'approaching_cap'
            ELSE 'under_cap' END AS cap_status,
       CAST(coalesce(greatest(t.total_donated_amount - 3425.00, 0), 0) AS DECIMAL(14,2))
         AS refund_amount,
       t.total_donated_amount > 200.00 AS is_eo_reportable,
       i.is_non_ontario, i.is_province_unknown, i.is_shared_address, i.is_missing_name,
       t.contribution_count > 10 AND t.avg_contribution_amount < 50.00 AS is_structuring_pattern,
       t.distinct_recipients >= 3 AS is_multi_recipient
FROM t
LEFT JOIN silver_contributors d ON t.contributor_key = d.contributor_key
LEFT JOIN i ON t.contributor_key = i.contributor_key
"""

DISCLOSURE_LIST_SQL = f"""
SELECT contributor_key, contributor_name AS contributor_last_name, contributor_type,
       contributor_city, contributor_province, contributor_postal_code, fiscal_year,
       total_donated_amount, is_eo_reportable, cap_status
FROM ({COMPLIANCE_FLAGS_SQL}) WHERE is_eo_reportable
"""

CAP_SUMMARY_SQL = f"""
SELECT cap_status, count(*) AS donor_count,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(14,2)) AS total_refund_exposure
FROM ({COMPLIANCE_FLAGS_SQL}) GROUP BY cap_status
"""

FLAG_COUNTS_SQL = f"""
WITH i AS ({IDENTITY_FLAGS_SQL}), c AS ({COMPLIANCE_FLAGS_SQL})
SELECT 'is_non_ontario' AS flag_name, 'donors' AS unit, count(*) FILTER (WHERE is_non_ontario) AS flagged_count FROM i
UNION ALL SELECT 'is_province_unknown', 'donors', count(*) FILTER (WHERE is_province_unknown) FROM i
UNION ALL SELECT 'is_missing_name', 'donors', count(*) FILTER (WHERE is_missing_name) FROM i
UNION ALL SELECT 'is_shared_address', 'donors', count(*) FILTER (WHERE is_shared_address) FROM i
UNION ALL SELECT 'is_eo_reportable', 'donor_years', count(*) FILTER (WHERE is_eo_reportable) FROM c
UNION ALL SELECT 'is_structuring_pattern', 'donor_years', count(*) FILTER (WHERE is_structuring_pattern) FROM c
UNION ALL SELECT 'is_multi_recipient', 'donor_years', count(*) FILTER (WHERE is_multi_recipient) FROM c
"""

FLAG_PRIORITY_SQL = f"""
WITH c AS ({COMPLIANCE_FLAGS_SQL}),
p AS (
  SELECT contributor_key, fiscal_year,
         CASE WHEN cap_status = 'over_cap' THEN 1
              WHEN coalesce(is_missing_name, false) THEN 2
              WHEN cap_status = 'at_cap' THEN 3
              WHEN cap_status = 'approaching_cap' THEN 4
              WHEN coalesce(is_non_ontario, false) THEN 5
              WHEN coalesce(is_shared_address, false) THEN 6
              WHEN coalesce(is_eo_reportable, false) THEN 7 END AS priority
  FROM c
)
SELECT contributor_key, fiscal_year, CAST(priority AS INTEGER) AS priority,
       CASE priority WHEN 1 THEN 'over_cap' WHEN 2 THEN 'missing_name' WHEN 3 THEN 'at_cap'
                     WHEN 4 THEN 'approaching_cap' WHEN 5 THEN 'non_ontario'
                     WHEN 6 THEN 'shared_address' WHEN 7 THEN 'eo_reportable' END AS priority_flag
FROM p
"""

CAP_TREND_SQL = f"""
SELECT contributor_key, count(DISTINCT fiscal_year) AS years_count,
       min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       max(total_donated_amount) AS max_total,
       count(*) FILTER (WHERE cap_status = 'over_cap') AS over_cap_years
FROM ({COMPLIANCE_FLAGS_SQL}) WHERE fiscal_year IS NOT NULL
GROUP BY contributor_key
HAVING count(DISTINCT fiscal_year) >= 2 AND count(*) FILTER (WHERE cap_status = 'under_cap') = 0
"""

INELIGIBLE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT contribution_id, contributor_key, contributor_type, fiscal_year, political_party,
       recipient_id, total_amount
FROM fd WHERE contributor_type IS NULL OR contributor_type <> 'Individuals'
"""

COMPLIANCE_CHECKS_SQL = f"""
WITH f AS ({COMPLIANCE_FLAGS_SQL}),
d AS ({DISCLOSURE_LIST_SQL}),
c AS (
  SELECT 'compliance_flags has rows' AS check_name, (SELECT count(*) FROM f) > 0 AS ok
  UNION ALL SELECT 'eo_disclosure_list has rows', (SELECT count(*) FROM d) > 0
  UNION ALL SELECT 'All over_cap donors have refund_amount > 0',
                   (SELECT count(*) FROM f WHERE cap_status = 'over_cap' AND refund_amount <= 0) = 0
  UNION ALL SELECT 'No eo_disclosure rows <= $200.00',
                   (SELECT count(*) FROM d WHERE total_donated_amount <= 200.00) = 0
  UNION ALL SELECT 'No NULL cap_status', (SELECT count(*) FROM f WHERE cap_status IS NULL) = 0
)
SELECT check_name, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status, 'phase_4' AS phase FROM c
"""
