"""Datasets about donors' patterns of giving, identities and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import clean, giving, history, same_person
from giftledger.plans.common import CONTRIBUTORS, read_raw, read_star
from giftledger.plans.reviews import REFILED_CONTRIBUTORS
from giftledger.sources.tables import read_table, scratch_folder


def thirty_day_peaks(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    s = read_star(spark, root)
    return giving.thirty_day_peaks(s.contributions, s.contributors, days)


def cap_status_changes(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return giving.cap_status_changes(s.contributions, s.events, s.contributors)


def recipient_summary(spark: SparkSession, root: str) -> DataFrame:
    s = read_star(spark, root)
    return giving.recipient_summary(s.contributions, s.events, s.recipients)


def linked_donor_groups(spark: SparkSession, root: str) -> DataFrame:
    return same_person.linked_donor_groups(read_table(spark, root, REFILED_CONTRIBUTORS))


def mistyped_names(spark: SparkSession, root: str) -> DataFrame:
    return same_person.mistyped_names(read_table(spark, root, REFILED_CONTRIBUTORS))


def cleaning_losses(spark: SparkSession, root: str) -> DataFrame:
    return clean.cleaning_losses(read_raw(spark, root))


def donor_history(spark: SparkSession, root: str, editions=(CONTRIBUTORS, REFILED_CONTRIBUTORS), out_path: str | None = None) -> DataFrame:
    """Take in the ``editions`` of the donor dimension one by one.

    The history up to each edition is a table of its own under ``out_path`` (a new folder under
    the checkpoint folder when not given); returns the last one.
    """
    out = out_path or scratch_folder(spark, "donor_history")
    table = None
    for number, name in enumerate(editions, 1):
        donors = read_table(spark, root, name)
        rows = history.first_edition(donors) if table is None else history.take_edition(table, donors, number)
        rows.write.mode("overwrite").parquet(f"{out}/through={number}")
        table = spark.read.parquet(f"{out}/through={number}")
    return table


# --- DuckDB reference SQL (tests compare the queries above with these) -------------------

THIRTY_DAY_PEAKS_SQL = """
WITH g AS (SELECT contributor_key, contribution_received_date AS d, monetary_amount AS m FROM silver_contributions
           WHERE monetary_amount > 0 AND contribution_received_date IS NOT NULL),
w AS (SELECT a.contributor_key, a.d, sum(b.m) AS peak, count(*) AS n, max(b.m) AS largest
      FROM (SELECT DISTINCT contributor_key, d FROM g) a
      JOIN g b ON a.contributor_key = b.contributor_key AND b.d BETWEEN a.d AND a.d + 29 GROUP BY 1, 2)
SELECT w.contributor_key, c.contributor_name, w.d AS peak_start, CAST(w.peak AS DECIMAL(22,2)) AS peak_amount,
       w.n AS gift_count, w.largest AS largest_gift
FROM w LEFT JOIN silver_contributors c USING (contributor_key)
QUALIFY row_number() OVER (PARTITION BY w.contributor_key ORDER BY w.peak DESC, w.d) = 1
"""

CAP_STATUS_CHANGES_SQL = """
WITH g AS (SELECT c.contributor_key, e.fiscal_year, c._ingested_at AS loaded_at, sum(c.monetary_amount) AS m
           FROM silver_contributions c LEFT JOIN silver_events e USING (electoral_event_key) GROUP BY 1, 2, 3),
t AS (SELECT *, sum(m) OVER w AS total FROM g WINDOW w AS (PARTITION BY contributor_key, fiscal_year ORDER BY loaded_at)),
s AS (SELECT *, CASE WHEN total > 3425 THEN 'over_cap' WHEN total = 3425 THEN 'at_cap'
                     WHEN total >= 3000 THEN 'approaching_cap' ELSE 'under_cap' END AS cap_status FROM t),
p AS (SELECT *, lag(cap_status, 1, 'under_cap') OVER (PARTITION BY contributor_key, fiscal_year ORDER BY loaded_at) AS previous_status
      FROM s)
SELECT loaded_at, p.contributor_key, c.contributor_name, fiscal_year, previous_status, cap_status,
       CAST(total AS DECIMAL(14,2)) AS total_donated_amount,
       CAST(greatest(coalesce(total, 0) - 3425, 0) AS DECIMAL(14,2)) AS refund_amount
FROM p LEFT JOIN silver_contributors c USING (contributor_key) WHERE previous_status <> cap_status
"""

RECIPIENT_SUMMARY_SQL = """
WITH g AS (SELECT c.recipient_id, e.fiscal_year, c.contributor_key, sum(c.monetary_amount) AS m, sum(c.total_amount) AS t, count(*) AS n
           FROM silver_contributions c LEFT JOIN silver_events e USING (electoral_event_key) GROUP BY 1, 2, 3),
s AS (SELECT recipient_id, fiscal_year, sum(m) AS m, sum(t) AS t, sum(n) AS n, count(*) AS donors, max(t) AS largest FROM g GROUP BY 1, 2)
SELECT s.recipient_id, fiscal_year, r.recipient_name, r.political_entity, r.political_party, r.electoral_district,
       CAST(m AS DECIMAL(14,2)) AS total_monetary, CAST(t AS DECIMAL(14,2)) AS total_amount, CAST(n AS BIGINT) AS contribution_count,
       donors AS unique_contributors, CAST(largest AS DECIMAL(14,2)) AS largest_donor_amount,
       -- integer cents: half of the divisor is added, so the quotient is rounded half up
       CASE WHEN t > 0 THEN CAST(sign(largest) * ((2 * 10000 * CAST(abs(largest) * 100 AS HUGEINT) + CAST(t * 100 AS HUGEINT))
            // (2 * CAST(t * 100 AS HUGEINT))) AS DECIMAL(24,2)) / 100 END AS largest_donor_pct
FROM s LEFT JOIN silver_recipients r ON s.recipient_id = r.recipient_id
"""

# Names of the cleaned donors, and all pairs of them.
MISTYPED_NAMES_SQL = r"""
WITH p AS (SELECT upper(trim(regexp_replace(contributor_first_name, '[^A-Za-z\s]', '', 'g'))) AS f,
                  upper(trim(regexp_replace(contributor_last_name, '[^A-Za-z\s]', '', 'g'))) AS l FROM refiled_contributors),
n AS (SELECT trim(regexp_replace(f || ' ' || l, '\s+', ' ', 'g')) AS name, count(*) AS donors FROM p
      WHERE trim(f) <> '' AND trim(l) <> '' GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.donors AS donors_a, b.donors AS donors_b
FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
"""
