"""Compliance flags: contribution cap, disclosure, identity and pattern rules.

Grain: one row per donor and fiscal year. The donor-year totals are one hash
aggregate (map-side partial aggregation absorbs donors with huge numbers of
gifts). Identity flags are per donor; the shared-address flag is an aggregate
per address joined back null-safely, so no single task has to hold all donors
of an address (the NULL address is one very large group). Adaptive execution
splits that hot key in the join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_RULES, ComplianceRules
from giftledger.functions import rules as R
from giftledger.functions.util import dec, exact_mean
from giftledger.operators.enrich import fact_with_year

MONEY = "decimal(14,2)"

FLAG_COLUMNS = (
    "contributor_key",
    "contributor_name",
    "contributor_type",
    "contributor_province",
    "contributor_postal_code",
    "contributor_city",
    "fiscal_year",
    "total_donated_amount",
    "contribution_count",
    "avg_contribution_amount",
    "distinct_recipients",
    "cap_status",
    "refund_amount",
    "is_eo_reportable",
    "is_non_ontario",
    "is_province_unknown",
    "is_shared_address",
    "is_missing_name",
    "is_structuring_pattern",
    "is_multi_recipient",
    "_aggregated_at",
)

DISCLOSURE_COLUMNS = (
    "contributor_key",
    "contributor_last_name",
    "contributor_type",
    "contributor_city",
    "contributor_province",
    "contributor_postal_code",
    "fiscal_year",
    "total_donated_amount",
    "is_eo_reportable",
    "cap_status",
    "_aggregated_at",
)

IDENTITY_FLAGS = ("is_non_ontario", "is_province_unknown", "is_missing_name", "is_shared_address")
DONOR_YEAR_FLAGS = ("is_eo_reportable", "is_structuring_pattern", "is_multi_recipient")


def donor_year_totals(contributions: DataFrame, events: DataFrame,
                      cube: DataFrame | None = None) -> DataFrame:
    """Per donor and fiscal year, on monetary gifts only.

    ``cube`` is an optional pre-aggregated gift table (one row per donor,
    recipient and event, see ``reports.gift_cube``) read instead of the fact.
    """
    if cube is not None:
        gifts = F.sum("gift_count").cast("bigint")
        monetary_count = F.sum("monetary_count")
        fact = cube
    else:
        fact = fact_with_year(contributions, events,
                              ["contributor_key", "recipient_id", "monetary_amount"])
        gifts = F.count(F.lit(1))
        monetary_count = F.count("monetary_amount")
    return fact.groupBy("contributor_key", "fiscal_year").agg(
        F.sum("monetary_amount").cast(MONEY).alias("total_donated_amount"),
        gifts.alias("contribution_count"),
        exact_mean(F.sum("monetary_amount"), monetary_count).cast(MONEY).alias("avg_contribution_amount"),
        F.count_distinct("recipient_id").cast("int").alias("distinct_recipients"),
    )


def distinct_count_over(df: DataFrame, value: str, by, alias: str) -> DataFrame:
    """Add the number of distinct non-NULL ``value`` among all rows with the same
    ``by`` values (NULL equal to NULL).

    Built as an aggregate joined back null-safely instead of a window: the
    aggregate spreads a huge group over many tasks (its first shuffle includes
    ``value``); the join back is planned by Spark from sizes, and adaptive
    execution turns it into a broadcast when the groups are few or splits the
    one huge group in a shuffle join.
    """
    by = list(by)
    counts = df.groupBy(*by).agg(F.count_distinct(value).alias(alias))
    counts = counts.select(*[F.col(c).alias(f"_by_{c}") for c in by], alias)
    cond = None
    for c in by:
        eq = F.col(c).eqNullSafe(F.col(f"_by_{c}"))
        cond = eq if cond is None else cond & eq
    return df.join(counts, cond, "left").drop(*[f"_by_{c}" for c in by])


ADDRESS = ("contributor_postal_code", "contributor_city")


def identity_flags(contributors: DataFrame, rules: ComplianceRules = DEFAULT_RULES,
                   keep_columns=()) -> DataFrame:
    """Per donor: non-home province, unknown province, missing name, shared address.

    An address is shared when more than one distinct non-NULL name occurs at
    the same (postal code, city), NULL equal to NULL, so all donors without an
    address form one (very large) address.
    """
    names = distinct_count_over(contributors, "contributor_name", ADDRESS, "_names_at_address")
    return names.select(
        "contributor_key",
        *keep_columns,
        R.is_non_home_province("contributor_province", rules).alias("is_non_ontario"),
        R.is_province_unknown("contributor_province").alias("is_province_unknown"),
        R.is_missing_name("contributor_first_name", "contributor_last_name").alias("is_missing_name"),
        (F.coalesce(F.col("_names_at_address"), F.lit(0)) > 1).alias("is_shared_address"),
    )


DONOR_ATTRS = ("contributor_name", "contributor_type", "contributor_province",
               "contributor_postal_code", "contributor_city")


def apply_amount_rules(df: DataFrame, rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    t = F.col("total_donated_amount")
    return df.withColumns(
        {
            "cap_status": R.cap_status(t, rules),
            "refund_amount": R.refund_amount(t, rules),
            "is_eo_reportable": R.is_eo_reportable(t, rules),
            "is_structuring_pattern": R.is_structuring_pattern(
                "contribution_count", "avg_contribution_amount", rules),
            "is_multi_recipient": R.is_multi_recipient("distinct_recipients", rules),
        }
    )


def compliance_flags(contributions: DataFrame, events: DataFrame, contributors: DataFrame,
                     run_ts, rules: ComplianceRules = DEFAULT_RULES,
                     cube: DataFrame | None = None) -> DataFrame:
    """One row per donor-year with cap status, refund and all seven flags.

    The donor attributes and identity flags are joined on one row per
    donor-year after aggregation (a shuffle join on the key, no hot key left).
    """
    totals = donor_year_totals(contributions, events, cube)
    donors = identity_flags(contributors, rules, keep_columns=DONOR_ATTRS)
    out = apply_amount_rules(totals.join(donors, "contributor_key", "left"), rules)
    return out.withColumn("_aggregated_at", F.lit(run_ts).cast("timestamp")).select(*FLAG_COLUMNS)


def order_by_severity(flags: DataFrame) -> DataFrame:
    """Over, at, approaching, then under the cap; amount descending within each."""
    return flags.orderBy(R.severity_rank("cap_status"), F.col("total_donated_amount").desc_nulls_last())


def disclosure_list(flags: DataFrame) -> DataFrame:
    """Reportable donor-years. ``contributor_last_name`` holds the full name."""
    return (
        flags.where(F.col("is_eo_reportable"))
        .withColumn("contributor_last_name", F.col("contributor_name"))
        .select(*DISCLOSURE_COLUMNS)
    )


def cap_summary(flags: DataFrame) -> DataFrame:
    """Donor-years and refund exposure per cap status."""
    return flags.groupBy("cap_status").agg(
        F.count(F.lit(1)).alias("donor_count"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(MONEY).alias("total_refund_exposure"),
    )


def over_cap_exposure(flags: DataFrame) -> DataFrame:
    """The overall over-cap refund exposure (0.00 when nobody is over the cap)."""
    return flags.agg(
        F.coalesce(F.sum(F.when(F.col("cap_status") == R.OVER_CAP, F.col("refund_amount"))),
                   F.lit(0)).cast(MONEY).alias("over_cap_exposure")
    )


def _flag_count_row(df: DataFrame, flags, unit: str) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in flags])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("flag_name"), F.col(f).alias("flagged_count"))
                                  for f in flags]))
    return counts.select(stacked.alias("s")).select(
        "s.flag_name", F.lit(unit).alias("unit"), "s.flagged_count")


def flag_counts(identity: DataFrame, flags: DataFrame) -> DataFrame:
    """Identity flags counted over donors, amount and pattern flags over donor-years."""
    return _flag_count_row(identity, IDENTITY_FLAGS, "donors").unionByName(
        _flag_count_row(flags, DONOR_YEAR_FLAGS, "donor_years"))


def flag_priority(flags: DataFrame) -> DataFrame:
    """The most serious flag per donor-year (NULL when none applies)."""
    cols = {c: F.col(c) for c in ("cap_status", "is_missing_name", "is_non_ontario",
                                  "is_shared_address", "is_eo_reportable")}
    prio = label = None
    for number, name, cond in R.PRIORITY_FLAGS:
        c = F.coalesce(cond(cols), F.lit(False))
        prio = F.when(c, F.lit(number)) if prio is None else prio.when(c, F.lit(number))
        label = F.when(c, F.lit(name)) if label is None else label.when(c, F.lit(name))
    return flags.select("contributor_key", "fiscal_year",
                        prio.cast("int").alias("priority"), label.alias("priority_flag"))


def cap_trend(flags: DataFrame) -> DataFrame:
    """Donors at or near the cap in every year they give, over two or more years."""
    yearly = flags.where(F.col("fiscal_year").isNotNull())
    agg = yearly.groupBy("contributor_key").agg(
        F.count_distinct("fiscal_year").alias("years_count"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        F.max("total_donated_amount").alias("max_total"),
        F.count_if(F.col("cap_status") == R.OVER_CAP).alias("over_cap_years"),
        F.count_if(F.col("cap_status") == R.UNDER_CAP).alias("_under"),
    )
    return agg.where((F.col("years_count") >= 2) & (F.col("_under") == 0)).drop("_under")


def ineligible_contributions(enriched: DataFrame, eligible_type: str = "Individuals") -> DataFrame:
    """Gifts from donors whose type is not exactly ``eligible_type`` (NULL included)."""
    t = F.col("contributor_type")
    return enriched.where(t.isNull() | (t != F.lit(eligible_type))).select(
        "contribution_id", "contributor_key", "contributor_type", "fiscal_year",
        "political_party", "recipient_id", "total_amount")


def compliance_check_counts(flags: DataFrame, disclosure: DataFrame,
                            rules: ComplianceRules = DEFAULT_RULES) -> dict:
    """The numbers behind the five compliance checks, one aggregate per table."""
    f = flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("cap_status") == R.OVER_CAP) & (F.col("refund_amount") <= 0)).alias("bad_refund"),
        F.count_if(F.col("cap_status").isNull()).alias("null_status"),
    ).first()
    d = disclosure.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_donated_amount") <= dec(rules.disclosure_threshold)).alias("low"),
    ).first()
    return {"flag_rows": f["rows"], "bad_refund": f["bad_refund"], "null_status": f["null_status"],
            "disclosure_rows": d["rows"], "low_disclosure": d["low"]}
