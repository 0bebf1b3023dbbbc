"""Fragments for the DuckDB reference SQL kept beside each query.

DuckDB divides decimals as DOUBLE, so the reference SQL does every rounded
division in integer cents, rounding half away from zero like Spark.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A decimal amount with two places as an exact integer of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def div_half_up(a: str, b: str) -> str:
    """Integer ``a / b`` rounded half away from zero (NULL when b is 0)."""
    return (f"(CASE WHEN ({b}) <> 0 THEN sign({a}) * sign({b}) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) END)")


def mean_2dp(total: str, count: str) -> str:
    """``total / count`` rounded half up to cents, as a decimal."""
    q = div_half_up(cents(total), f"CAST({count} AS HUGEINT)")
    return f"(CAST({q} AS DECIMAL(38,0)) * 0.01)"


def pct_2dp(part: str, whole: str) -> str:
    """``100 × part / whole`` rounded half up to two places."""
    q = div_half_up(f"{cents(part)} * 10000", cents(whole))
    return f"(CAST({q} AS DECIMAL(38,0)) * 0.01)"


# Contributions with the fiscal year and recipient attributes (left joins).
FACT_CTE = """
f AS (
  SELECT c.*, e.fiscal_year, r.political_party, r.electoral_district, r.political_entity
  FROM silver_contributions c
  LEFT JOIN silver_events e ON c.electoral_event_key = e.electoral_event_key
  LEFT JOIN silver_recipients r ON c.recipient_id = r.recipient_id
)"""

# The same plus the donor attributes.
ENRICHED_CTE = FACT_CTE + """,
fd AS (
  SELECT f.*, d.contributor_type, d.contributor_name, d.contributor_province,
         d.contributor_city, d.contributor_postal_code
  FROM f LEFT JOIN silver_contributors d ON f.contributor_key = d.contributor_key
)"""
