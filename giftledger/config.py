"""Rule thresholds and report parameters.

Two rule sets live here and are kept apart on purpose:

* ``ComplianceRules`` models the provincial (Ontario) rules used by the
  compliance stage: one yearly cap over all recipients, a disclosure
  threshold, and the structuring / multi-recipient heuristics.
* ``FederalLimits`` models the per-party annual contribution limit used by
  the dashboard reports: a base amount for a base year plus a yearly step.

All money thresholds are ``Decimal`` so that equality tests such as
``at_cap`` are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class ComplianceRules:
    cap: Decimal = Decimal("3425.00")
    approaching_floor: Decimal = Decimal("3000.00")
    disclosure_threshold: Decimal = Decimal("200.00")
    structuring_min_count: int = 10
    structuring_max_avg: Decimal = Decimal("50.00")
    multi_recipient_min: int = 3
    home_province: str = "ON"


@dataclass(frozen=True)
class FederalLimits:
    """Annual per-party limit: ``base`` in ``base_year``, ``step`` more per later year."""

    base_year: int = 2025
    base: Decimal = Decimal("1750.00")
    step: Decimal = Decimal("25.00")


@dataclass(frozen=True)
class ReportRules:
    """Thresholds of the dashboard datasets; every one is a parameter."""

    top_districts: int = 20
    top_provinces: int = 10
    top_scatter: int = 200
    bucket_width: Decimal = Decimal("200")
    single_donor_min_total: Decimal = Decimal("1000.00")
    high_avg_threshold: Decimal = Decimal("1500.00")
    scatter_min_total: Decimal = Decimal("500.00")
    scatter_max_total: Decimal = Decimal("50000.00")
    scatter_max_count: int = 50
    cross_party_threshold: Decimal = Decimal("3500.00")
    missing_data_min_total: Decimal = Decimal("500.00")
    small_gift_min_count: int = 10
    small_gift_max_avg: Decimal = Decimal("100.00")
    # Lower bounds of the donor frequency buckets, in order.
    frequency_edges: tuple = field(
        default=(("Single", 1), ("Occasional", 2), ("Regular", 6), ("Frequent", 13))
    )


DEFAULT_RULES = ComplianceRules()
DEFAULT_LIMITS = FederalLimits()
DEFAULT_REPORTS = ReportRules()

# Top contributors kept per fiscal year in the summary table.
TOP_CONTRIBUTORS_PER_YEAR = 100
