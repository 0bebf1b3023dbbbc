"""The twenty-seven dashboard datasets over a folder of star tables.

Each named dataset takes ``(spark, root, years=None)``; ``years`` is the
multi-select fiscal-year filter (all years when None). ``refresh_dashboard``
writes every dataset for one selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_LIMITS, DEFAULT_REPORTS, FederalLimits, ReportRules
from giftledger.operators import enrich as E
from giftledger.operators import reports as R
from giftledger.operators import summaries as A
from giftledger.plans import gold
from giftledger.plans.common import Star, log, read_star, run_timestamp
from giftledger.plans.sql_text import ENRICHED_CTE, FACT_CTE, mean_2dp, pct_2dp
from giftledger.schemas import PROVINCE_CODES
from giftledger.sources.tables import (
    remove_staged,
    row_counts,
    scratch_folder,
    stage,
    table_path,
    write_tables,
)


def inputs(star: Star, years=None, rules: ReportRules = DEFAULT_REPORTS,
           limits: FederalLimits = DEFAULT_LIMITS, cube: DataFrame | None = None) -> R.ReportInputs:
    return R.ReportInputs(star.contributions, star.contributors, star.recipients, star.events,
                          tuple(years) if years is not None else None, rules, limits, cube)


def _inp(spark: SparkSession, root: str, years=None) -> R.ReportInputs:
    return inputs(read_star(spark, root), years)


def top_districts(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.top_districts(_inp(spark, root, years)).orderBy("district_rank")


def party_share(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.party_share(_inp(spark, root, years))


def top_contributor_provinces(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.top_contributor_provinces(_inp(spark, root, years))


def multi_party_top_donors(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.multi_party_top_donors(_inp(spark, root, years))


def contribution_distribution(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.contribution_distribution(_inp(spark, root, years))


def party_year_comparison(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.party_year_comparison(_inp(spark, root, years))


def district_anomalies(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.district_anomalies(_inp(spark, root, years))


def contribution_curve(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.contribution_curve(_inp(spark, root, years)).orderBy("bucket_start")


def province_by_party(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.province_by_party(_inp(spark, root, years))


def province_top10(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.province_top10(_inp(spark, root, years)).orderBy("province_rank")


def party_province_matrix(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.party_province_matrix(_inp(spark, root, years))


def party_monetary_split(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.party_monetary_split(_inp(spark, root, years))


def party_avg_vs_count(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.party_avg_vs_count(_inp(spark, root, years))


def contributor_frequency(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.contributor_frequency(_inp(spark, root, years))


def contributor_scatter(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.contributor_scatter(_inp(spark, root, years)).orderBy("donor_rank")


def repeat_vs_new(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.repeat_vs_new(_inp(spark, root, years))


def non_monetary_pct(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.non_monetary_pct(_inp(spark, root, years))


def anomaly_distribution(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.anomaly_distribution(_inp(spark, root, years)).orderBy("avg_bucket")


def over_limit_contributors(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.over_limit_contributors(_inp(spark, root, years))


def over_limit_summary(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.over_limit_summary(_inp(spark, root, years))


def high_total_across_parties(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.high_total_across_parties(_inp(spark, root, years))


def large_single_contributions(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.large_single_contributions(_inp(spark, root, years))


def missing_data_large_donors(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.missing_data_large_donors(_inp(spark, root, years))


def frequent_small_donations(spark: SparkSession, root: str, years=None) -> DataFrame:
    return R.frequent_small_donations(_inp(spark, root, years))


def dashboard_datasets(star: Star, years=None, cube: DataFrame | None = None,
                       top: DataFrame | None = None) -> dict:
    """All 27 datasets, by their dashboard names, for one year selection.

    ``cube`` is an optional pre-aggregated gift table (``reports.gift_cube``)
    that the datasets built on sums and counts read instead of the fact, and
    ``top`` the top donors of all years, if they were ranked before.
    """
    inp = inputs(star, years, cube=cube)
    inp.top = top if top is not None else R.top_contributor_rows(inputs(star, cube=cube))
    ts = run_timestamp()

    def filtered(builder):
        return E.filter_years(builder(star, ts, cube), inp.years)

    return {
        "by_party": filtered(gold.summary_by_party),
        "by_year": filtered(gold.summary_by_year),
        "by_district": R.top_districts(inp),
        "by_contributor_type": filtered(gold.summary_by_contributor_type),
        "top_contributors": A.stamp(R.top_contributor_rows(inp), ts).select(*gold.TOP_COLUMNS),
        "party_share": R.party_share(inp),
        "province_summary": R.top_contributor_provinces(inp),
        "multi_party_donors": R.multi_party_top_donors(inp),
        "contribution_distribution": R.contribution_distribution(inp),
        "party_year_comparison": R.party_year_comparison(inp),
        "top_districts_anomaly": R.district_anomalies(inp),
        "contribution_curve": R.contribution_curve(inp),
        "province_by_party": R.province_by_party(inp),
        "province_top10": R.province_top10(inp),
        "party_province_matrix": R.party_province_matrix(inp),
        "party_monetary_split": R.party_monetary_split(inp),
        "party_avg_vs_count": R.party_avg_vs_count(inp),
        "contributor_frequency": R.contributor_frequency(inp),
        "contributor_scatter": R.contributor_scatter(inp),
        "repeat_vs_new": R.repeat_vs_new(inp),
        "non_monetary_pct": R.non_monetary_pct(inp),
        "anomaly_distribution": R.anomaly_distribution(inp),
        "over_limit_contributors": R.over_limit_contributors(inp),
        "high_total_across_parties": R.high_total_across_parties(inp),
        "large_single_contributions": R.large_single_contributions(inp),
        "missing_data_large_donors": R.missing_data_large_donors(inp),
        "frequent_small_donations": R.frequent_small_donations(inp),
    }


def register_views(star: Star, years=None, prefix: str = "") -> list:
    """Register the four star tables and the 27 datasets as temporary views. Returns the view names."""
    names = []
    tables = {"contributions": star.contributions, "contributors": star.contributors,
              "recipients": star.recipients, "electoral_events": star.events}
    for name, df in {**tables, **dashboard_datasets(star, years)}.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def refresh_dashboard(star: Star, out_root: str, years=None) -> DataFrame:
    """Write every dataset under ``out_root``; returns (dataset, row_count) rows."""
    spark = star.contributions.sparkSession
    # One pass over the fact builds the gift cube; most datasets then read the
    # cube (one row per donor, recipient and event) instead of the fact.
    cube, cube_path = stage(R.gift_cube(star.contributions, star.events, star.recipients), "gift_cube")
    staged = [cube_path]
    try:
        top, top_path = stage(R.top_contributor_rows(inputs(star, cube=cube)), "top_contributors")
        staged.append(top_path)
        datasets = dashboard_datasets(star, years, cube, top)
        write_tables((df, table_path(out_root, name), {}) for name, df in datasets.items())
    finally:
        for path in staged:
            remove_staged(spark, path)
    counts = row_counts({name: spark.read.parquet(table_path(out_root, name)) for name in datasets})
    log.info("dashboard datasets written to %s: %s", out_root, counts)
    return spark.createDataFrame(sorted(counts.items()), "dataset string, row_count bigint")


def dashboard_refresh(spark: SparkSession, root: str, years=None) -> DataFrame:
    out = scratch_folder(spark, "dashboard")
    return refresh_dashboard(read_star(spark, root), out, years).orderBy(F.col("dataset"))


# --- DuckDB reference SQL (all years, default parameters) -----------------------------------

_YEAR_FACT = """f AS (
  SELECT c.*, e.fiscal_year FROM silver_contributions c
  LEFT JOIN silver_events e ON c.electoral_event_key = e.electoral_event_key
)"""
_DONOR = "LEFT JOIN silver_contributors c ON {t}.contributor_key = c.contributor_key"
_LIMIT = "CAST(1750.00 + 25.00 * ({y} - 2025) AS DECIMAL(14,2))"
_BUCKET = "CAST(floor(CAST(total_amount * 100 AS BIGINT) / 20000.0) AS BIGINT)"

TOP_DISTRICTS_SQL = f"""
WITH {FACT_CTE},
g AS (
  SELECT electoral_district, CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
         count(*) AS contribution_count, count(DISTINCT contributor_key) AS unique_contributors
  FROM f WHERE electoral_district IS NOT NULL GROUP BY electoral_district
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, electoral_district) AS INTEGER)
         AS district_rank, *
FROM g QUALIFY district_rank <= 20
"""

PARTY_SHARE_SQL = f"""
WITH {FACT_CTE},
g AS (SELECT fiscal_year, political_party, CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount
      FROM f GROUP BY fiscal_year, political_party),
y AS (SELECT fiscal_year, sum(total_amount) AS yt FROM g WHERE fiscal_year IS NOT NULL
      GROUP BY fiscal_year)
SELECT g.fiscal_year, g.political_party, g.total_amount,
       CAST({pct_2dp('g.total_amount', 'y.yt')} AS DECIMAL(5,2)) AS pct_share
FROM g LEFT JOIN y ON g.fiscal_year = y.fiscal_year
"""

TOP_CONTRIBUTOR_PROVINCES_SQL = f"""
WITH t AS ({gold.TOP_CONTRIBUTORS_SQL})
SELECT coalesce(contributor_province, 'Unknown') AS contributor_province,
       count(*) AS contributor_count,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
       CAST({mean_2dp('sum(total_amount)', 'count(*)')} AS DECIMAL(24,2)) AS avg_total
FROM t GROUP BY 1
"""

MULTI_PARTY_TOP_DONORS_SQL = f"""
WITH {FACT_CTE},
t AS ({gold.TOP_CONTRIBUTORS_SQL}),
pc AS (SELECT contributor_key, fiscal_year, count(DISTINCT political_party) AS n
       FROM f GROUP BY contributor_key, fiscal_year)
SELECT t.fiscal_year, t.rank_in_year, t.contributor_key, t.contributor_name, t.total_amount,
       CAST(pc.n AS INTEGER) AS parties_count, t.parties_contributed_to
FROM t JOIN pc ON t.contributor_key = pc.contributor_key
              AND t.fiscal_year IS NOT DISTINCT FROM pc.fiscal_year
WHERE pc.n >= 2
"""

CONTRIBUTION_DISTRIBUTION_SQL = f"""
WITH {_YEAR_FACT}, k AS (SELECT {_BUCKET} AS k FROM f)
SELECT CAST(k * 200 AS VARCHAR) || '-' || CAST(k * 200 + 200 AS VARCHAR) AS amount_range,
       count(*) AS contribution_count
FROM k GROUP BY k
"""

CONTRIBUTION_CURVE_SQL = f"""
WITH {_YEAR_FACT}, k AS (SELECT {_BUCKET} AS k, total_amount FROM f)
SELECT CAST(k * 200 AS DECIMAL(14,2)) AS bucket_start, count(*) AS contribution_count,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount
FROM k GROUP BY k
"""

PARTY_YEAR_COMPARISON_SQL = f"""
WITH {FACT_CTE},
g AS (SELECT political_party, fiscal_year, CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount
      FROM f WHERE fiscal_year IS NOT NULL GROUP BY political_party, fiscal_year)
SELECT g.political_party, g.fiscal_year, g.total_amount, p.total_amount AS previous_year_total,
       CAST(g.total_amount - p.total_amount AS DECIMAL(25,2)) AS change_amount
FROM g LEFT JOIN g p ON g.political_party IS NOT DISTINCT FROM p.political_party
                    AND p.fiscal_year = g.fiscal_year - 1
"""

DISTRICT_ANOMALIES_SQL = f"""
WITH d AS ({gold.DISTRICT_TOTALS_SQL}),
a AS (
  SELECT electoral_district, fiscal_year, political_party, total_amount, unique_contributors,
         CAST({mean_2dp('total_amount', 'unique_contributors')} AS DECIMAL(24,2)) AS avg_per_contributor
  FROM d WHERE electoral_district IS NOT NULL
)
SELECT *, CASE WHEN unique_contributors = 1 AND total_amount > 1000.00 THEN 'Single Donor'
               WHEN avg_per_contributor > 1500.00 THEN 'High Avg' ELSE 'Normal' END AS anomaly_flag
FROM a
"""

ANOMALY_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(avg_per_contributor / 200) * 200 AS DECIMAL(24,2)) AS avg_bucket,
       count(*) AS district_count, count(*) FILTER (WHERE anomaly_flag <> 'Normal') AS anomaly_count
FROM ({DISTRICT_ANOMALIES_SQL}) WHERE avg_per_contributor IS NOT NULL GROUP BY 1
"""

PROVINCE_BY_PARTY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT coalesce(contributor_province, 'Unknown') AS contributor_province, political_party,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount, count(*) AS contribution_count,
       count(DISTINCT contributor_key) AS unique_contributors
FROM fd GROUP BY 1, 2
"""

PROVINCE_TOP10_SQL = f"""
WITH {ENRICHED_CTE},
g AS (
  SELECT coalesce(contributor_province, 'Unknown') AS p,
         CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
         count(DISTINCT contributor_key) AS unique_contributors,
         CAST({mean_2dp('sum(total_amount)', 'count(*)')} AS DECIMAL(24,2)) AS avg_contribution
  FROM fd GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, p) AS INTEGER) AS province_rank,
       p AS contributor_province, total_amount, unique_contributors, avg_contribution
FROM g QUALIFY province_rank <= 10
"""

PARTY_PROVINCE_MATRIX_SQL = f"""
WITH {ENRICHED_CTE}
SELECT political_party,
""" + ",\n".join(
    f"  CAST(sum(total_amount) FILTER (WHERE contributor_province = '{p}') AS DECIMAL(24,2)) AS \"{p}\""
    for p in PROVINCE_CODES
) + """,
  CAST(sum(total_amount) FILTER (WHERE contributor_province IS NULL) AS DECIMAL(24,2)) AS "unknown"
FROM fd GROUP BY political_party
"""

PARTY_MONETARY_SPLIT_SQL = f"""
WITH {FACT_CTE}
SELECT political_party, CAST(sum(monetary_amount) AS DECIMAL(22,2)) AS total_monetary,
       CAST(sum(non_monetary_amount) AS DECIMAL(22,2)) AS total_non_monetary,
       CAST(sum(total_amount) AS DECIMAL(23,2)) AS total_amount
FROM f GROUP BY political_party
"""

PARTY_AVG_VS_COUNT_SQL = f"""
WITH {FACT_CTE}
SELECT political_party,
       CAST({mean_2dp('sum(monetary_amount)', 'count(monetary_amount)')} AS DECIMAL(14,2))
         AS avg_contribution,
       CAST(quantile_disc(monetary_amount, 0.5) AS DECIMAL(12,2)) AS median_contribution,
       count(DISTINCT contributor_key) AS unique_contributors,
       CAST(sum(total_amount) AS DECIMAL(23,2)) AS total_amount
FROM f GROUP BY political_party
"""

NON_MONETARY_PCT_SQL = f"""
SELECT political_party, total_non_monetary, total_amount,
       CAST(CASE WHEN total_non_monetary IS NOT NULL
                 THEN {pct_2dp('total_non_monetary', 'total_amount')} END AS DECIMAL(7,2))
         AS non_monetary_pct
FROM ({PARTY_MONETARY_SPLIT_SQL})
"""

CONTRIBUTOR_FREQUENCY_SQL = f"""
WITH {_YEAR_FACT},
d AS (SELECT contributor_key, count(*) AS n, sum(total_amount) AS t FROM f GROUP BY 1)
SELECT CASE WHEN n = 1 THEN 'Single' WHEN n <= 5 THEN 'Occasional' WHEN n <= 12 THEN 'Regular'
            ELSE 'Frequent' END AS frequency_bucket,
       count(*) AS donor_count, CAST(sum(t) AS DECIMAL(23,2)) AS total_amount
FROM d GROUP BY 1
"""

REPEAT_VS_NEW_SQL = f"""
WITH {_YEAR_FACT},
d AS (SELECT contributor_key, count(*) AS n, sum(total_amount) AS t FROM f GROUP BY 1)
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS donor_type, count(*) AS donor_count,
       sum(n) AS contribution_count, CAST(sum(t) AS DECIMAL(23,2)) AS total_amount
FROM d GROUP BY 1
"""

CONTRIBUTOR_SCATTER_SQL = f"""
WITH {_YEAR_FACT},
d AS (SELECT contributor_key, CAST(sum(total_amount) AS DECIMAL(23,2)) AS total_amount,
             count(*) AS contribution_count FROM f GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, contributor_key) AS INTEGER)
               AS donor_rank, *
      FROM d WHERE total_amount > 500.00 AND total_amount <= 50000.00 AND contribution_count <= 50
      QUALIFY donor_rank <= 200)
SELECT r.donor_rank, r.contributor_key, c.contributor_name, r.total_amount, r.contribution_count,
       CAST({mean_2dp('r.total_amount', 'r.contribution_count')} AS DECIMAL(23,2)) AS avg_amount
FROM r {_DONOR.format(t='r')}
"""

OVER_LIMIT_CONTRIBUTORS_SQL = f"""
WITH {FACT_CTE},
g AS (SELECT contributor_key, political_party, fiscal_year,
             CAST(sum(total_amount) AS DECIMAL(23,2)) AS party_total
      FROM f WHERE political_party IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, {_LIMIT.format(y='fiscal_year')} AS annual_limit FROM g)
SELECT l.contributor_key, c.contributor_name, l.political_party, l.fiscal_year, l.party_total,
       l.annual_limit, CAST(l.party_total - l.annual_limit AS DECIMAL(24,2)) AS amount_over_limit
FROM l {_DONOR.format(t='l')} WHERE l.party_total > l.annual_limit
"""

OVER_LIMIT_SUMMARY_SQL = f"""
SELECT count(*) AS over_limit_count,
       CAST(max(amount_over_limit) AS DECIMAL(24,2)) AS max_over_limit,
       CAST(sum(amount_over_limit) AS DECIMAL(34,2)) AS total_over_limit
FROM ({OVER_LIMIT_CONTRIBUTORS_SQL})
"""

HIGH_TOTAL_ACROSS_PARTIES_SQL = f"""
WITH {FACT_CTE},
g AS (SELECT contributor_key, fiscal_year, CAST(sum(total_amount) AS DECIMAL(23,2)) AS grand_total,
             count(DISTINCT political_party) AS parties_count,
             coalesce(array_to_string(list_sort(list(DISTINCT political_party)
                                  FILTER (WHERE political_party IS NOT NULL)), ', '), '') AS parties_list
      FROM f WHERE fiscal_year IS NOT NULL GROUP BY 1, 2)
SELECT g.contributor_key, c.contributor_name, g.fiscal_year, g.grand_total, g.parties_count,
       g.parties_list
FROM g {_DONOR.format(t='g')} WHERE g.grand_total > 3500.00
"""

LARGE_SINGLE_CONTRIBUTIONS_SQL = f"""
WITH {FACT_CTE}
SELECT f.contribution_id, f.contributor_key, c.contributor_name, f.political_party, f.fiscal_year,
       f.contribution_received_date, f.total_amount, {_LIMIT.format(y='f.fiscal_year')} AS annual_limit
FROM f {_DONOR.format(t='f')}
WHERE f.fiscal_year IS NOT NULL AND f.total_amount > {_LIMIT.format(y='f.fiscal_year')}
"""

MISSING_DATA_LARGE_DONORS_SQL = f"""
WITH {_YEAR_FACT},
g AS (SELECT contributor_key, fiscal_year, CAST(sum(total_amount) AS DECIMAL(23,2)) AS total_amount
      FROM f GROUP BY 1, 2),
m AS (
  SELECT g.contributor_key, c.contributor_name, g.fiscal_year, g.total_amount,
         concat_ws(', ',
           CASE WHEN coalesce(trim(c.contributor_province), '') = '' THEN 'province' END,
           CASE WHEN coalesce(trim(c.contributor_city), '') = '' THEN 'city' END,
           CASE WHEN coalesce(trim(c.contributor_postal_code), '') = '' THEN 'postal_code' END)
           AS missing_field
  FROM g {_DONOR.format(t='g')} WHERE g.total_amount > 500.00
)
SELECT * FROM m WHERE missing_field <> ''
"""

FREQUENT_SMALL_DONATIONS_SQL = f"""
WITH {FACT_CTE},
g AS (SELECT contributor_key, political_party, fiscal_year, count(*) AS contribution_count,
             sum(total_amount) AS s
      FROM f WHERE political_party IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.contributor_key, c.contributor_name, g.political_party, g.fiscal_year,
       g.contribution_count,
       CAST({mean_2dp('g.s', 'g.contribution_count')} AS DECIMAL(23,2)) AS avg_amount,
       CAST(g.s AS DECIMAL(23,2)) AS total_amount
FROM g {_DONOR.format(t='g')}
WHERE g.contribution_count >= 10 AND g.s < 100.00 * g.contribution_count
"""


def province_year_trend(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Donor provinces year over year: money, donors and change from the previous year."""
    return R.province_year_trend(_inp(spark, root, years))


def donor_retention(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Share of each party's donors of a fiscal year who give to it again the next year."""
    return R.donor_retention(_inp(spark, root, years))


def early_receipts(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Gifts received before their fiscal year began, per fiscal year."""
    return R.early_receipts(_inp(spark, root, years))


PROVINCE_YEAR_TREND_SQL = f"""
WITH {ENRICHED_CTE},
g AS (SELECT coalesce(contributor_province, 'Unknown') AS contributor_province, fiscal_year,
             CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
             count(DISTINCT contributor_key) AS unique_contributors
      FROM fd WHERE fiscal_year IS NOT NULL GROUP BY 1, 2)
SELECT g.contributor_province, g.fiscal_year, g.total_amount, g.unique_contributors,
       p.total_amount AS previous_year_total,
       CAST(g.total_amount - p.total_amount AS DECIMAL(25,2)) AS change_amount
FROM g LEFT JOIN g p ON g.contributor_province = p.contributor_province
                    AND p.fiscal_year = g.fiscal_year - 1
"""

DONOR_RETENTION_SQL = f"""
WITH {FACT_CTE},
d AS (SELECT DISTINCT contributor_key, political_party, fiscal_year FROM f
      WHERE political_party IS NOT NULL AND fiscal_year IS NOT NULL),
g AS (SELECT d.political_party, d.fiscal_year, count(*) AS donor_count,
             CASE WHEN d.fiscal_year < (SELECT max(fiscal_year) FROM d) THEN count(n.contributor_key) END
               AS retained_count
      FROM d LEFT JOIN d n ON n.contributor_key = d.contributor_key
                          AND n.political_party = d.political_party
                          AND n.fiscal_year = d.fiscal_year + 1
      GROUP BY 1, 2)
SELECT *, CAST({pct_2dp('CAST(retained_count AS DECIMAL(20,2))', 'CAST(donor_count AS DECIMAL(20,2))')}
               AS DECIMAL(5,2)) AS retention_pct
FROM g
"""

EARLY_RECEIPTS_SQL = f"""
WITH {_YEAR_FACT}
SELECT fiscal_year, count(*) AS contribution_count,
       count(*) FILTER (WHERE year(contribution_received_date) < fiscal_year) AS early_count,
       CAST(sum(total_amount) FILTER (WHERE year(contribution_received_date) < fiscal_year)
            AS DECIMAL(23,2)) AS early_amount
FROM f WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year
"""


def party_years_side_by_side(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Each party's money per fiscal year as columns (all fiscal years when ``years`` is None)."""
    star = read_star(spark, root)
    if years is None:
        # the event dimension is small and bounded: its distinct years name the columns
        years = sorted(r.fiscal_year for r in star.events.select("fiscal_year").distinct().collect()
                       if r.fiscal_year is not None)
    return R.party_years_side_by_side(inputs(star), years)


PARTY_YEARS_SIDE_BY_SIDE_SQL = f"""
WITH {FACT_CTE}
SELECT political_party,
""" + ",\n".join(
    f"  CAST(sum(total_amount) FILTER (WHERE fiscal_year = {y}) AS DECIMAL(24,2)) AS total_{y}"
    for y in (2024, 2025, 2026)
) + """
FROM f WHERE fiscal_year IN (2024, 2025, 2026) GROUP BY political_party
"""
