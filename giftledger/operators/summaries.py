"""The five summary tables and their reconciliation.

Every summary is one partial/final hash aggregate over the fact joined
map-side to the small dimensions. Distinct donor counts use Spark's exact
``count(DISTINCT)`` (an Expand plus a two-level aggregate), which also
collapses a hot donor on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.config import TOP_CONTRIBUTORS_PER_YEAR
from giftledger.functions.util import exact_mean, percent

MONEY = "decimal(14,2)"

# Relative rank error of the approximate median is 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000


def _sum(c: str, alias: str, dtype: str = MONEY) -> Column:
    return F.sum(c).cast(dtype).alias(alias)


def _mean(c: str, alias: str, df: DataFrame | None = None) -> Column:
    """Exact mean of non-NULL ``c``; on a pre-aggregated input the count of
    non-NULL values is the sum of ``<c without _amount>_count``."""
    count_col = c.replace("_amount", "_count")
    if df is not None and count_col in df.columns:
        return exact_mean(F.sum(c), F.sum(count_col)).cast(MONEY).alias(alias)
    return exact_mean(F.sum(c), F.count(c)).cast(MONEY).alias(alias)


def _count() -> Column:
    return F.count(F.lit(1)).alias("contribution_count")


def _donors() -> Column:
    return F.count_distinct("contributor_key").alias("unique_contributors")


def gift_count(df: DataFrame) -> Column:
    """Number of gifts: rows of the fact, or the sum of ``gift_count`` when the
    input is pre-aggregated."""
    if "gift_count" in df.columns:
        return F.sum("gift_count").cast("bigint").alias("contribution_count")
    return _count()


def stamp(df: DataFrame, run_ts, column: str = "_aggregated_at") -> DataFrame:
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def by_party(fact: DataFrame) -> DataFrame:
    """Per party and fiscal year: three sums, gifts, donors, mean monetary gift.

    ``fact`` is the fact or the pre-aggregated gift cube (same columns)."""
    return fact.groupBy("political_party", "fiscal_year").agg(
        _sum("monetary_amount", "total_monetary"),
        _sum("non_monetary_amount", "total_non_monetary"),
        _sum("total_amount", "total_amount"),
        gift_count(fact),
        _donors(),
        _mean("monetary_amount", "avg_contribution", fact),
    )


def by_district(fact: DataFrame) -> DataFrame:
    """Per district, fiscal year and party (NULL district = national money)."""
    return fact.groupBy("electoral_district", "fiscal_year", "political_party").agg(
        _sum("monetary_amount", "total_monetary"),
        _sum("total_amount", "total_amount"),
        gift_count(fact),
        _donors(),
    )


def share_of_group(df: DataFrame, measure: str, by: str, alias: str,
                   dtype: str = "decimal(5,2)") -> DataFrame:
    """Percentage of ``measure`` within its ``by`` group (NULL for a NULL group,
    and where refunds make the share too large for ``dtype``).

    Runs on an already aggregated (small) table, so the window is cheap.
    """
    group_total = F.sum(measure).over(Window.partitionBy(by))
    pct = F.when(F.col(by).isNotNull(), percent(F.col(measure), group_total))
    return df.withColumn(alias, pct.try_cast(dtype))


def donor_year_gifts(fact: DataFrame) -> DataFrame:
    """Gifts summed to one row per donor and fiscal year, ready to join donor attributes."""
    return fact.groupBy("contributor_key", "fiscal_year").agg(
        F.sum("monetary_amount").alias("monetary_amount"),
        F.sum("total_amount").alias("total_amount"),
        gift_count(fact).alias("gift_count"),
    )


def by_contributor_type(fact: DataFrame) -> DataFrame:
    """Per fiscal year and donor type, with the type's share of its year."""
    agg = fact.groupBy("fiscal_year", "contributor_type").agg(
        _sum("monetary_amount", "total_monetary"),
        _sum("total_amount", "total_amount"),
        gift_count(fact),
        _donors(),
    )
    return share_of_group(agg, "total_amount", "fiscal_year", "pct_of_total_amount")


def median_by(counts: DataFrame, by: str) -> DataFrame:
    """Exact lower median of ``monetary_amount`` per ``by``, from ``gift_count`` rows per amount.

    Its input has one row per distinct amount, however many gifts there are.
    """
    per_amount = (counts.where(F.col("monetary_amount").isNotNull()).groupBy(by, "monetary_amount")
                  .agg(F.sum("gift_count").alias("n")))
    group = Window.partitionBy(by)
    running = F.sum("n").over(group.orderBy("monetary_amount"))
    return (per_amount.withColumns({"up_to": running, "total": F.sum("n").over(group)})
            .where(F.col("up_to") * 2 >= F.col("total")).groupBy(by)
            .agg(F.min("monetary_amount").cast("decimal(12,2)").alias("median_contribution")))


def by_year_from_parts(cube: DataFrame, amounts: DataFrame) -> DataFrame:
    """The annual summary from the gift cube and the gifts counted by amount (see ``gift_parts``)."""
    totals = cube.groupBy("fiscal_year").agg(
        _sum("monetary_amount", "total_monetary"),
        _sum("non_monetary_amount", "total_non_monetary"),
        _sum("total_amount", "total_amount"),
        gift_count(cube),
        _donors(),
        F.count_distinct("recipient_id").alias("unique_recipients"),
        _mean("monetary_amount", "avg_contribution", cube),
    )
    medians = median_by(amounts, "fiscal_year").withColumnRenamed("fiscal_year", "_year")
    return totals.join(F.broadcast(medians), F.col("fiscal_year").eqNullSafe(F.col("_year")), "left").drop("_year")


def by_year(fact: DataFrame) -> DataFrame:
    """The annual summary from single gifts, in one pass.

    Gifts are counted per year and donor, per year and recipient, and per year and amount at
    once. The number of groups gives the distinct counts, and the amounts with their
    counts give the median: a year's row holds one entry per distinct amount.
    """
    keys = ["contributor_key", "recipient_id", "monetary_amount"]
    parts = fact.groupingSets([["fiscal_year", k] for k in keys], "fiscal_year", *keys).agg(
        F.grouping_id().alias("part"), F.count(F.lit(1)).alias("n"), F.count("monetary_amount").alias("given"),
        *[F.sum(c).alias(f"sum_{c}") for c in ("monetary_amount", "non_monetary_amount", "total_amount")])
    donor, recipient, amount = (F.col("part") == bits for bits in (0b011, 0b101, 0b110))

    def total(c: str, dtype: str = MONEY) -> Column:
        return F.sum(F.when(donor, F.col(c))).cast(dtype)

    entry = F.when(amount & F.col("monetary_amount").isNotNull(), F.struct("monetary_amount", "n"))
    years = parts.groupBy("fiscal_year").agg(
        total("sum_monetary_amount").alias("total_monetary"),
        total("sum_non_monetary_amount").alias("total_non_monetary"),
        total("sum_total_amount").alias("total_amount"),
        total("n", "bigint").alias("contribution_count"),
        F.count(F.when(donor, F.col("contributor_key"))).alias("unique_contributors"),
        F.count(F.when(recipient, F.col("recipient_id"))).alias("unique_recipients"),
        exact_mean(F.sum(F.when(donor, F.col("sum_monetary_amount"))), total("given", "bigint")).cast(MONEY).alias("avg_contribution"),
        F.sort_array(F.collect_list(entry)).alias("amounts"),
        total("given", "bigint").alias("given"),
    )
    none = F.struct(F.lit(0).cast("bigint").alias("up_to"), F.lit(None).cast("decimal(12,2)").alias("median"))
    median = F.aggregate("amounts", none, lambda seen, x: F.struct(
        (seen["up_to"] + x["n"]).alias("up_to"),
        F.when(seen["median"].isNull() & ((seen["up_to"] + x["n"]) * 2 >= F.col("given")), x["monetary_amount"])
        .otherwise(seen["median"]).cast("decimal(12,2)").alias("median")))
    return years.withColumn("median_contribution", median["median"]).drop("amounts", "given")


def sorted_set(c: str) -> Column:
    """Distinct non-NULL values sorted by code point (bounded by the number of parties)."""
    return F.sort_array(F.collect_set(c))


def donor_year_parties(fact: DataFrame) -> DataFrame:
    """Per donor and fiscal year: sums, gifts and the sorted party set (array)."""
    return fact.groupBy("contributor_key", "fiscal_year").agg(
        _sum("monetary_amount", "total_monetary"),
        _sum("total_amount", "total_amount"),
        gift_count(fact),
        sorted_set("political_party").alias("parties"),
    )


def donor_summary(fact: DataFrame, contributors: DataFrame) -> DataFrame:
    """Per donor and year, with the donor's name, type and province.

    Aggregates first, then joins the donor dimension on one row per donor-year.
    """
    from giftledger.operators.enrich import with_contributor

    agg = donor_year_parties(fact)
    return with_contributor(agg, contributors).select(
        "contributor_key",
        "contributor_name",
        "contributor_type",
        "contributor_province",
        "fiscal_year",
        "total_monetary",
        "total_amount",
        "contribution_count",
        F.concat_ws(", ", "parties").alias("parties_contributed_to"),
        "parties",
    )


def top_per_year(df: DataFrame, n: int = TOP_CONTRIBUTORS_PER_YEAR,
                 order=None, rank_col: str = "rank_in_year") -> DataFrame:
    """Rows numbered 1, 2, … within each fiscal year, keeping the first ``n``.

    The filter sits right on ``row_number`` so Spark plans a partial
    per-partition top-n (WindowGroupLimit) before the shuffle by year: only
    ``n`` rows per year and map task cross the network.
    """
    order = order or [F.col("total_amount").desc_nulls_last(), F.col("contributor_key").asc()]
    w = Window.partitionBy("fiscal_year").orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_contributors(fact: DataFrame, contributors: DataFrame,
                     n: int = TOP_CONTRIBUTORS_PER_YEAR) -> DataFrame:
    """The ``n`` largest donors of each fiscal year with their donor attributes.

    Ranking runs on the aggregated donor-years, and donors are looked up for the
    kept rows only.
    """
    from giftledger.operators.enrich import with_contributor

    top = with_contributor(top_per_year(donor_year_parties(fact), n), contributors)
    return top.withColumn("parties_contributed_to", F.concat_ws(", ", "parties"))


def reconcile_totals(party: DataFrame, year: DataFrame, tolerance: str = "0.01",
                     include_missing: bool = False) -> DataFrame:
    """Party totals summed per year against the annual totals.

    By default only years present on both sides are compared (inner join).
    With ``include_missing`` a year found on one side only is reported too,
    with a NULL total and ``passed`` false.
    """
    p = party.where(F.col("fiscal_year").isNotNull()).groupBy("fiscal_year").agg(
        F.sum("total_amount").alias("party_total")
    )
    y = year.where(F.col("fiscal_year").isNotNull()).select(
        "fiscal_year", F.col("total_amount").alias("year_total")
    )
    diff = F.abs(F.col("party_total") - F.col("year_total"))
    passed = F.coalesce(diff <= F.lit(tolerance).cast("decimal(3,2)"), F.lit(False))
    return p.join(y, "fiscal_year", "full" if include_missing else "inner").select(
        "fiscal_year",
        "party_total",
        "year_total",
        diff.alias("difference"),
        passed.alias("passed"),
    )
