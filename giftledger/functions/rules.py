"""Compliance rules as column expressions.

Thresholds come from ``ComplianceRules`` and are decimal literals, so the
comparisons are exact (``3425.00`` is ``at_cap``, not ``over_cap``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_RULES, ComplianceRules
from giftledger.functions.util import as_col, dec, is_blank, is_present

OVER_CAP = "over_cap"
AT_CAP = "at_cap"
APPROACHING_CAP = "approaching_cap"
UNDER_CAP = "under_cap"
CAP_STATUS_ORDER = (OVER_CAP, AT_CAP, APPROACHING_CAP, UNDER_CAP)


def cap_status(total, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    """over_cap above the cap, at_cap equal, approaching_cap at or above the
    floor, otherwise under_cap (a NULL total included)."""
    t = as_col(total)
    return (
        F.when(t > dec(rules.cap), F.lit(OVER_CAP))
        .when(t == dec(rules.cap), F.lit(AT_CAP))
        .when(t >= dec(rules.approaching_floor), F.lit(APPROACHING_CAP))
        .otherwise(F.lit(UNDER_CAP))
    )


def refund_amount(total, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    """max(total − cap, 0) as decimal(14,2); 0.00 for a NULL total."""
    t = as_col(total)
    over = F.greatest(t - dec(rules.cap), dec(0))
    return F.coalesce(over, dec(0)).cast("decimal(14,2)")


def is_eo_reportable(total, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    """Total strictly above the disclosure threshold; NULL for a NULL total."""
    return as_col(total) > dec(rules.disclosure_threshold)


def is_structuring_pattern(count, avg, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    """Many small gifts: count above the minimum and rounded average below the maximum."""
    return (as_col(count) > F.lit(rules.structuring_min_count)) & (
        as_col(avg) < dec(rules.structuring_max_avg)
    )


def is_multi_recipient(n, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    return as_col(n) >= F.lit(rules.multi_recipient_min)


def is_province_unknown(province) -> Column:
    return is_blank(province)


def is_non_home_province(province, rules: ComplianceRules = DEFAULT_RULES) -> Column:
    """Province present and, trimmed and upper-cased, not the home province."""
    p = as_col(province)
    return is_present(p) & (F.coalesce(F.upper(F.trim(p)), F.lit("")) != F.lit(rules.home_province))


def is_missing_name(first, last) -> Column:
    """Both first and last name blank."""
    return is_blank(first) & is_blank(last)


# Review priority: (number, label, condition builder) from most to least serious.
PRIORITY_FLAGS = (
    (1, "over_cap", lambda c: c["cap_status"] == F.lit(OVER_CAP)),
    (2, "missing_name", lambda c: F.coalesce(c["is_missing_name"], F.lit(False))),
    (3, "at_cap", lambda c: c["cap_status"] == F.lit(AT_CAP)),
    (4, "approaching_cap", lambda c: c["cap_status"] == F.lit(APPROACHING_CAP)),
    (5, "non_ontario", lambda c: F.coalesce(c["is_non_ontario"], F.lit(False))),
    (6, "shared_address", lambda c: F.coalesce(c["is_shared_address"], F.lit(False))),
    (7, "eo_reportable", lambda c: F.coalesce(c["is_eo_reportable"], F.lit(False))),
)


def severity_rank(status) -> Column:
    """0 for over_cap … 3 for under_cap, for read order."""
    s = as_col(status)
    out = F.when(s == F.lit(CAP_STATUS_ORDER[0]), F.lit(0))
    for i, name in enumerate(CAP_STATUS_ORDER[1:], start=1):
        out = out.when(s == F.lit(name), F.lit(i))
    return out.otherwise(F.lit(len(CAP_STATUS_ORDER)))
