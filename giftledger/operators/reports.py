"""Dashboard datasets.

Every dataset takes the star schema and an optional set of fiscal years
(``years=None`` means all years; a NULL year never matches a selection).
Plan shape, for scale:

* The recipient and event dimensions are small and bounded; they are joined
  map-side (see ``operators.enrich``).
* Whatever needs a donor attribute first aggregates the fact to one row per
  donor (or donor and party), then joins the donor dimension, so the join
  input is bounded by the number of donors and has no hot key.
* Rankings sort only the small aggregated result (``orderBy().limit()`` is a
  per-partition top-k), never the fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.config import (
    DEFAULT_LIMITS,
    DEFAULT_REPORTS,
    TOP_CONTRIBUTORS_PER_YEAR,
    FederalLimits,
    ReportRules,
)
from giftledger.functions.util import dec, exact_mean, is_blank, percent
from giftledger.operators import enrich as E
from giftledger.operators import summaries as A
from giftledger.schemas import PROVINCE_CODES

UNKNOWN_PROVINCE = "Unknown"
NO_DISTRICT = "National / No District"


@dataclass
class ReportInputs:
    """The star tables plus the report parameters."""

    contributions: DataFrame
    contributors: DataFrame
    recipients: DataFrame
    events: DataFrame
    years: tuple | None = None
    rules: ReportRules = field(default_factory=lambda: DEFAULT_REPORTS)
    limits: FederalLimits = field(default_factory=lambda: DEFAULT_LIMITS)
    # Pre-aggregated gifts (see ``gift_cube``); None means read the fact itself.
    cube: DataFrame | None = None
    # Top donors of all years when already ranked (see ``top_contributor_rows``).
    top: DataFrame | None = None

    def gifts(self, years: bool = True) -> DataFrame:
        """Gifts with fiscal year, party and district, ``gift_count`` and amount sums.

        Either the pre-aggregated cube (one row per donor, recipient and event)
        or the fact itself with ``gift_count`` = 1; reports sum ``gift_count``
        and the amounts, so both give the same results.
        """
        if self.cube is not None:
            df = self.cube
        else:
            df = E.fact_with_year_party(
                self.contributions, self.events, self.recipients,
                ["contributor_key", "total_amount", "monetary_amount", "non_monetary_amount"],
                attrs=("political_party", "electoral_district"),
            ).withColumns({"gift_count": F.lit(1).cast("bigint"),
                           "monetary_count": F.col("monetary_amount").isNotNull().cast("bigint")})
        return E.filter_years(df, self.years) if years else df

    def fact(self, columns, party: bool = False, years: bool = True) -> DataFrame:
        """Fact columns with fiscal year (and party), filtered to the selected years."""
        if party:
            df = E.fact_with_year_party(self.contributions, self.events, self.recipients, columns,
                                        attrs=("political_party", "electoral_district"))
        else:
            df = E.fact_with_year(self.contributions, self.events, columns)
        return E.filter_years(df, self.years) if years else df

    def donors(self, *attrs) -> DataFrame:
        return self.contributors.select("contributor_key", *attrs)


def gift_cube(contributions: DataFrame, events: DataFrame, recipients: DataFrame) -> DataFrame:
    """One row per (donor, recipient, event): gift count and amount sums, with
    the fiscal year, party and district attached.

    Aggregating first shrinks the fact (repeat gifts, and the few donors with
    a very large share of all rows, collapse), then the bounded dimensions
    are joined map-side onto the smaller table.
    """
    agg = contributions.groupBy("contributor_key", "recipient_id", "electoral_event_key").agg(
        F.count(F.lit(1)).alias("gift_count"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("monetary_amount").alias("monetary_amount"),
        F.count("monetary_amount").alias("monetary_count"),
        F.sum("non_monetary_amount").alias("non_monetary_amount"),
    )
    agg = E.with_fiscal_year(agg, events)
    return E.with_recipient(agg, recipients, ("political_party", "electoral_district"))


def gifts_total() -> Column:
    """Number of gifts behind the rows being aggregated."""
    return F.sum("gift_count").cast("bigint")


def label_missing(df: DataFrame) -> DataFrame:
    """NULL district → national label; NULL province → Unknown."""
    out = df
    if "electoral_district" in df.columns:
        out = out.withColumn("electoral_district", F.coalesce("electoral_district", F.lit(NO_DISTRICT)))
    if "contributor_province" in df.columns:
        out = out.withColumn("contributor_province",
                             F.coalesce("contributor_province", F.lit(UNKNOWN_PROVINCE)))
    return out


def annual_limit(year, limits: FederalLimits = DEFAULT_LIMITS) -> Column:
    """The per-party limit of a fiscal year: base ± step per year from the base year."""
    y = year if isinstance(year, Column) else F.col(year)
    return (dec(limits.base) + dec(limits.step) * (y - F.lit(limits.base_year))).cast("decimal(14,2)")


def ranked(df: DataFrame, n: int, order, rank_col: str) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n (top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _with_name(df: DataFrame, inp: ReportInputs) -> DataFrame:
    return E.with_contributor(df, inp.contributors, ["contributor_name"])


# --- RP1–RP5: summaries, filtered -------------------------------------------------

def top_districts(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    agg = fact.where(F.col("electoral_district").isNotNull()).groupBy("electoral_district").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
        gifts_total().alias("contribution_count"),
        F.count_distinct("contributor_key").alias("unique_contributors"),
    )
    out = ranked(agg, inp.rules.top_districts,
                 [F.col("total_amount").desc(), F.col("electoral_district").asc()], "district_rank")
    return out.select("district_rank", "electoral_district", "total_amount",
                      "contribution_count", "unique_contributors")


def party_share(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    agg = fact.groupBy("fiscal_year", "political_party").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"))
    return A.share_of_group(agg, "total_amount", "fiscal_year", "pct_share")


def top_contributor_rows(inp: ReportInputs) -> DataFrame:
    """Top contributors per fiscal year (all years ranked, then the selection)."""
    top = inp.top
    if top is None:
        top = A.top_contributors(inp.gifts(years=False), inp.contributors, TOP_CONTRIBUTORS_PER_YEAR)
    return E.filter_years(top, inp.years)


def top_contributor_provinces(inp: ReportInputs) -> DataFrame:
    top = label_missing(top_contributor_rows(inp))
    agg = top.groupBy("contributor_province").agg(
        F.count(F.lit(1)).alias("contributor_count"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
    )
    return agg.withColumn("avg_total", exact_mean("total_amount", "contributor_count")
                          .cast("decimal(24,2)"))


def multi_party_top_donors(inp: ReportInputs) -> DataFrame:
    top = top_contributor_rows(inp).withColumn("parties_count", F.size("parties"))
    return top.where(F.col("parties_count") >= 2).select(
        "fiscal_year", "rank_in_year", "contributor_key", "contributor_name", "total_amount",
        F.col("parties_count").cast("int"), "parties_contributed_to")


# --- distributions -------------------------------------------------------------------

def _bucket(c: str, width) -> Column:
    return F.floor(F.col(c) / dec(width, 10, 0)).cast("bigint")


def contribution_distribution(inp: ReportInputs) -> DataFrame:
    w = int(inp.rules.bucket_width)
    fact = inp.fact(["total_amount"]).withColumn("_k", _bucket("total_amount", w))
    agg = fact.groupBy("_k").agg(F.count(F.lit(1)).alias("contribution_count"))
    lo = F.col("_k") * F.lit(w)
    label = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(w)).cast("string"))
    return agg.select(label.alias("amount_range"), "contribution_count")


def contribution_curve(inp: ReportInputs) -> DataFrame:
    w = int(inp.rules.bucket_width)
    fact = inp.fact(["total_amount"]).withColumn("_k", _bucket("total_amount", w))
    agg = fact.groupBy("_k").agg(
        F.count(F.lit(1)).alias("contribution_count"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
    )
    start = (F.col("_k") * F.lit(w)).cast("decimal(14,2)")
    return agg.select(start.alias("bucket_start"), "contribution_count", "total_amount")


# --- party views ----------------------------------------------------------------------

def with_previous_year(totals: DataFrame, group: str) -> DataFrame:
    """Add last year's ``total_amount`` of the same ``group`` and the change since.

    ``totals`` has one row per group and fiscal year. Both new columns are NULL
    when the year before is missing.
    """
    by_year = Window.partitionBy(group).orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1
    out = totals.withColumn("previous_year_total", F.when(follows, F.lag("total_amount").over(by_year)))
    return out.withColumn("change_amount", (F.col("total_amount") - F.col("previous_year_total"))
                          .cast("decimal(25,2)"))


def party_year_comparison(inp: ReportInputs) -> DataFrame:
    """All years, ignoring the selection; previous year matched exactly (year − 1)."""
    fact = inp.gifts(years=False)
    cur = fact.where(F.col("fiscal_year").isNotNull()).groupBy("political_party", "fiscal_year").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"))
    return with_previous_year(cur, "political_party")


def party_monetary_split(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    return fact.groupBy("political_party").agg(
        F.sum("monetary_amount").cast("decimal(22,2)").alias("total_monetary"),
        F.sum("non_monetary_amount").cast("decimal(22,2)").alias("total_non_monetary"),
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"),
    )


def party_avg_vs_count(inp: ReportInputs) -> DataFrame:
    fact = inp.fact(["contributor_key", "monetary_amount", "total_amount"], party=True)
    amounts = fact.groupBy("political_party").agg(
        exact_mean(F.sum("monetary_amount"), F.count("monetary_amount"))
        .cast("decimal(14,2)").alias("avg_contribution"),
        F.percentile_approx("monetary_amount", 0.5, A.MEDIAN_ACCURACY)
        .cast("decimal(12,2)").alias("median_contribution"),
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"),
    )
    # apart from the median: together, Spark keeps a median sketch for every donor
    donors = fact.groupBy(F.col("political_party").alias("_party")).agg(
        F.count_distinct("contributor_key").alias("unique_contributors"))
    return amounts.join(donors, F.col("political_party").eqNullSafe(F.col("_party"))).select(
        "political_party", "avg_contribution", "median_contribution", "unique_contributors", "total_amount")


def non_monetary_pct(inp: ReportInputs) -> DataFrame:
    agg = party_monetary_split(inp)
    pct = F.when(F.col("total_non_monetary").isNotNull(),
                 percent("total_non_monetary", "total_amount"))
    return agg.select("political_party", "total_non_monetary", "total_amount",
                      pct.try_cast("decimal(7,2)").alias("non_monetary_pct"))


# --- districts --------------------------------------------------------------------------

def district_anomalies(inp: ReportInputs) -> DataFrame:
    """District-year-party groups funded by a single donor or with a high average."""
    r = inp.rules
    fact = inp.gifts().where(F.col("electoral_district").isNotNull())
    agg = fact.groupBy("electoral_district", "fiscal_year", "political_party").agg(
        F.sum("monetary_amount").cast("decimal(14,2)").alias("total_monetary"),
        F.sum("total_amount").cast("decimal(14,2)").alias("total_amount"),
        gifts_total().alias("contribution_count"),
        F.count_distinct("contributor_key").alias("unique_contributors"),
    )
    avg = exact_mean("total_amount", "unique_contributors").cast("decimal(24,2)")
    agg = agg.withColumn("avg_per_contributor", avg)
    flag = (
        F.when((F.col("unique_contributors") == 1) & (F.col("total_amount") > dec(r.single_donor_min_total)),
               F.lit("Single Donor"))
        .when(F.col("avg_per_contributor") > dec(r.high_avg_threshold), F.lit("High Avg"))
        .otherwise(F.lit("Normal"))
    )
    return agg.select("electoral_district", "fiscal_year", "political_party", "total_amount",
                      "unique_contributors", "avg_per_contributor", flag.alias("anomaly_flag"))


def anomaly_distribution(inp: ReportInputs) -> DataFrame:
    w = inp.rules.bucket_width
    rows = district_anomalies(inp).where(F.col("avg_per_contributor").isNotNull())
    bucket = (F.floor(F.col("avg_per_contributor") / dec(w, 10, 0)) * dec(w, 10, 0)).cast("decimal(24,2)")
    return rows.groupBy(bucket.alias("avg_bucket")).agg(
        F.count(F.lit(1)).alias("district_count"),
        F.count_if(F.col("anomaly_flag") != F.lit("Normal")).alias("anomaly_count"),
    )


# --- provinces (donor attribute: aggregate per donor first) ---------------------------------

def _per_donor_party(inp: ReportInputs) -> DataFrame:
    per = inp.gifts().groupBy("contributor_key", "political_party").agg(
        F.sum("total_amount").alias("_total"), gifts_total().alias("_n"))
    return E.with_contributor(per, inp.contributors, ["contributor_province"])


def province_by_party(inp: ReportInputs) -> DataFrame:
    per = label_missing(_per_donor_party(inp))
    return per.groupBy("contributor_province", "political_party").agg(
        F.sum("_total").cast("decimal(24,2)").alias("total_amount"),
        F.sum("_n").cast("bigint").alias("contribution_count"),
        F.count_distinct("contributor_key").alias("unique_contributors"),
    )


def province_top10(inp: ReportInputs) -> DataFrame:
    per = inp.gifts().groupBy("contributor_key").agg(F.sum("total_amount").alias("_total"),
                                                     gifts_total().alias("_n"))
    per = label_missing(E.with_contributor(per, inp.contributors, ["contributor_province"]))
    agg = per.groupBy("contributor_province").agg(
        F.sum("_total").cast("decimal(24,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_contributors"),
        F.sum("_n").alias("_rows"),
    ).withColumn("avg_contribution", exact_mean("total_amount", "_rows").cast("decimal(24,2)"))
    out = ranked(agg, inp.rules.top_provinces,
                 [F.col("total_amount").desc(), F.col("contributor_province").asc()], "province_rank")
    return out.select("province_rank", "contributor_province", "total_amount",
                      "unique_contributors", "avg_contribution")


def party_province_matrix(inp: ReportInputs) -> DataFrame:
    per = _per_donor_party(inp).withColumn(
        "_prov", F.coalesce("contributor_province", F.lit("unknown")))
    columns = list(PROVINCE_CODES) + ["unknown"]
    piv = per.groupBy("political_party").pivot("_prov", columns).agg(
        F.sum("_total").cast("decimal(24,2)"))
    return piv.select("political_party", *[F.col(c).cast("decimal(24,2)").alias(c) for c in columns])


# --- donors ---------------------------------------------------------------------------------

def _per_donor(inp: ReportInputs) -> DataFrame:
    return inp.gifts().groupBy("contributor_key").agg(
        F.sum("total_amount").alias("total_amount"), gifts_total().alias("contribution_count"))


def contributor_frequency(inp: ReportInputs) -> DataFrame:
    edges = inp.rules.frequency_edges
    n = F.col("contribution_count")
    bucket = None
    for i, (label, lower) in enumerate(edges):
        upper = edges[i + 1][1] if i + 1 < len(edges) else None
        cond = (n >= lower) & (n < upper) if upper is not None else (n >= lower)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    per = _per_donor(inp).withColumn("frequency_bucket", bucket)
    return per.where(F.col("frequency_bucket").isNotNull()).groupBy("frequency_bucket").agg(
        F.count(F.lit(1)).alias("donor_count"),
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"),
    )


def repeat_vs_new(inp: ReportInputs) -> DataFrame:
    per = _per_donor(inp).withColumn(
        "donor_type", F.when(F.col("contribution_count") == 1, F.lit("One-time")).otherwise(F.lit("Repeat")))
    return per.groupBy("donor_type").agg(
        F.count(F.lit(1)).alias("donor_count"),
        F.sum("contribution_count").cast("bigint").alias("contribution_count"),
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"),
    )


def contributor_scatter(inp: ReportInputs) -> DataFrame:
    r = inp.rules
    per = _per_donor(inp).withColumn("total_amount", F.col("total_amount").cast("decimal(23,2)"))
    kept = per.where((F.col("total_amount") > dec(r.scatter_min_total))
                     & (F.col("total_amount") <= dec(r.scatter_max_total))
                     & (F.col("contribution_count") <= r.scatter_max_count))
    top = ranked(kept, r.top_scatter,
                 [F.col("total_amount").desc(), F.col("contributor_key").asc()], "donor_rank")
    top = E.with_contributor_for_few(top, inp.contributors, ["contributor_name"]).withColumn(
        "avg_amount", exact_mean("total_amount", "contribution_count").cast("decimal(23,2)"))
    return top.select("donor_rank", "contributor_key", "contributor_name", "total_amount",
                      "contribution_count", "avg_amount")


# --- federal limit and pattern flags ------------------------------------------------------

def over_limit_contributors(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    fact = fact.where(F.col("political_party").isNotNull() & F.col("fiscal_year").isNotNull())
    agg = fact.groupBy("contributor_key", "political_party", "fiscal_year").agg(
        F.sum("total_amount").cast("decimal(23,2)").alias("party_total"))
    agg = agg.withColumn("annual_limit", annual_limit("fiscal_year", inp.limits))
    over = agg.where(F.col("party_total") > F.col("annual_limit")).withColumn(
        "amount_over_limit", (F.col("party_total") - F.col("annual_limit")).cast("decimal(24,2)"))
    return _with_name(over, inp).select(
        "contributor_key", "contributor_name", "political_party", "fiscal_year", "party_total",
        "annual_limit", "amount_over_limit")


def over_limit_summary(inp: ReportInputs) -> DataFrame:
    rows = over_limit_contributors(inp)
    return rows.agg(
        F.count(F.lit(1)).alias("over_limit_count"),
        F.max("amount_over_limit").cast("decimal(24,2)").alias("max_over_limit"),
        F.sum("amount_over_limit").cast("decimal(34,2)").alias("total_over_limit"),
    )


def high_total_across_parties(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    agg = fact.where(F.col("fiscal_year").isNotNull()).groupBy("contributor_key", "fiscal_year").agg(
        F.sum("total_amount").cast("decimal(23,2)").alias("grand_total"),
        F.count_distinct("political_party").alias("parties_count"),
        F.concat_ws(", ", A.sorted_set("political_party")).alias("parties_list"),
    )
    high = agg.where(F.col("grand_total") > dec(inp.rules.cross_party_threshold))
    return _with_name(high, inp).select("contributor_key", "contributor_name", "fiscal_year",
                                        "grand_total", "parties_count", "parties_list")


def large_single_contributions(inp: ReportInputs) -> DataFrame:
    fact = inp.fact(["contribution_id", "contributor_key", "contribution_received_date",
                     "total_amount"], party=True)
    fact = fact.where(F.col("fiscal_year").isNotNull()).withColumn(
        "annual_limit", annual_limit("fiscal_year", inp.limits))
    big = fact.where(F.col("total_amount") > F.col("annual_limit"))
    return _with_name(big, inp).select(
        "contribution_id", "contributor_key", "contributor_name", "political_party", "fiscal_year",
        "contribution_received_date", "total_amount", "annual_limit")


def missing_data_large_donors(inp: ReportInputs) -> DataFrame:
    fact = inp.gifts()
    agg = fact.groupBy("contributor_key", "fiscal_year").agg(
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"))
    big = agg.where(F.col("total_amount") > dec(inp.rules.missing_data_min_total))
    donors = inp.donors("contributor_name", "contributor_province", "contributor_city",
                        "contributor_postal_code")
    joined = big.join(donors, "contributor_key", "left")
    missing = F.concat_ws(
        ", ",
        F.when(is_blank("contributor_province"), F.lit("province")),
        F.when(is_blank("contributor_city"), F.lit("city")),
        F.when(is_blank("contributor_postal_code"), F.lit("postal_code")),
    )
    return joined.withColumn("missing_field", missing).where(F.col("missing_field") != "").select(
        "contributor_key", "contributor_name", "fiscal_year", "total_amount", "missing_field")


def frequent_small_donations(inp: ReportInputs) -> DataFrame:
    r = inp.rules
    fact = inp.gifts()
    fact = fact.where(F.col("political_party").isNotNull() & F.col("fiscal_year").isNotNull())
    agg = fact.groupBy("contributor_key", "political_party", "fiscal_year").agg(
        gifts_total().alias("contribution_count"),
        F.sum("total_amount").cast("decimal(23,2)").alias("total_amount"),
    )
    # exact mean < max_avg  ⇔  total < max_avg × count (no rounding involved)
    small = agg.where((F.col("contribution_count") >= r.small_gift_min_count)
                      & (F.col("total_amount") < dec(r.small_gift_max_avg) * F.col("contribution_count")))
    small = small.withColumn("avg_amount",
                             exact_mean("total_amount", "contribution_count").cast("decimal(23,2)"))
    return _with_name(small, inp).select(
        "contributor_key", "contributor_name", "political_party", "fiscal_year",
        "contribution_count", "avg_amount", "total_amount")


# --- further views ---------------------------------------------------------------------------

def province_year_trend(inp: ReportInputs) -> DataFrame:
    """Per donor province and fiscal year: money, distinct donors and the change
    from the province's previous fiscal year (all years; NULL years left out)."""
    fact = inp.gifts(years=False).where(F.col("fiscal_year").isNotNull())
    per = fact.groupBy("contributor_key", "fiscal_year").agg(F.sum("total_amount").alias("_total"))
    per = label_missing(E.with_contributor(per, inp.contributors, ["contributor_province"]))
    cur = per.groupBy("contributor_province", "fiscal_year").agg(
        F.sum("_total").cast("decimal(24,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_contributors"),
    )
    return with_previous_year(cur, "contributor_province")


def donor_retention(inp: ReportInputs) -> DataFrame:
    """Per party and fiscal year: donors who gave to the party that year, and how
    many of them gave to the same party again the next fiscal year (NULL for the last year)."""
    fact = inp.gifts(years=False).where(
        F.col("political_party").isNotNull() & F.col("fiscal_year").isNotNull())
    givers = fact.select("contributor_key", "political_party", "fiscal_year").distinct()
    later = F.lead("fiscal_year").over(
        Window.partitionBy("contributor_key", "political_party").orderBy("fiscal_year"))
    agg = givers.withColumn("_again", later == F.col("fiscal_year") + 1).groupBy("political_party", "fiscal_year").agg(
        F.count(F.lit(1)).alias("donor_count"),
        F.count_if("_again").alias("retained_count"),
    )
    # nothing is known yet about the year after the last one
    known = F.col("fiscal_year") < F.max("fiscal_year").over(Window.partitionBy())
    agg = agg.withColumn("retained_count", F.when(known, F.col("retained_count")))
    return agg.withColumn("retention_pct",
                          percent("retained_count", "donor_count").cast("decimal(5,2)"))


def early_receipts(inp: ReportInputs) -> DataFrame:
    """Per fiscal year: gifts received before that fiscal year began, against all gifts."""
    fact = inp.fact(["contribution_received_date", "total_amount"]).where(
        F.col("fiscal_year").isNotNull())
    early = F.year("contribution_received_date") < F.col("fiscal_year")
    return fact.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("contribution_count"),
        F.count_if(early).alias("early_count"),
        F.sum(F.when(early, F.col("total_amount"))).cast("decimal(23,2)").alias("early_amount"),
    )


def party_years_side_by_side(inp: ReportInputs, years) -> DataFrame:
    """One row per party, one column of money raised per fiscal year in ``years``
    (NULL when the party raised nothing that year); the year selection of the
    dashboard does not apply, the columns are the years asked for."""
    years = [int(y) for y in years]
    totals = inp.gifts(years=False).where(F.col("fiscal_year").isin(years))
    piv = totals.groupBy("political_party").pivot("fiscal_year", years).agg(
        F.sum("total_amount").cast("decimal(24,2)"))
    return piv.select("political_party", *[F.col(str(y)).alias(f"total_{y}") for y in years])
