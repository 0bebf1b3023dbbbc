"""Sets of donors per fiscal year, stored so that any choice of years can be pooled later.

Distinct donors of several years can't be added up. So each donor gets a number,
and each group of a year (party and donor type) keeps its donors as bitmaps over
these numbers. Uniting the bitmaps of the chosen years counts each donor once,
without reading a single contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions.util import exact_mean
from giftledger.operators import enrich as E
from giftledger.operators.reviews import by_overview_level, donor_year_party_sums

GROUP = ("fiscal_year", "political_party", "contributor_type")


def numbered_donors(contributions: DataFrame, events: DataFrame, recipients: DataFrame,
                    contributors: DataFrame) -> DataFrame:
    """Sums per donor, fiscal year and party, with a number per donor (``donor``; NULL without a key).

    Numbers depend on how rows are spread over tasks, so write the result before using
    it twice. A donor's rows are gathered to number them: one for each year and party.
    """
    gifts = E.fact_with_year_party(
        contributions, events, recipients, ["contributor_key", "monetary_amount", "total_amount"],
        attrs=("political_party",)).where(F.col("fiscal_year").isNotNull())
    sums = donor_year_party_sums(gifts)
    donors = sums.groupBy("contributor_key").agg(
        F.collect_list(F.struct(*[c for c in sums.columns if c != "contributor_key"])).alias("sums"))
    donors = E.with_contributor(donors, contributors, ["contributor_type"]).withColumn(
        "donor", F.when(F.col("contributor_key").isNotNull(), F.monotonically_increasing_id()))
    return donors.select("donor", "contributor_type", F.inline("sums"))


def year_sums(numbered: DataFrame) -> DataFrame:
    """Amounts and gifts per fiscal year, party and donor type."""
    return numbered.groupBy(*GROUP).agg(*[
        F.sum(c).alias(c) for c in ("monetary", "monetary_gifts", "total", "gifts")])


def year_donors(numbered: DataFrame) -> DataFrame:
    """Donors per fiscal year, party and donor type: a bitmap for each ``bucket`` of 32,768 numbers."""
    return numbered.where(F.col("donor").isNotNull()).groupBy(
        *GROUP, F.bitmap_bucket_number("donor").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("donor")).alias("donors"))


def pooled_overview(sums: DataFrame, donors: DataFrame, years) -> DataFrame:
    """The figures of ``reviews.year_selection_overview`` from ``year_sums`` and ``year_donors``."""
    key = ["level", "label"]
    figures = ["monetary", "monetary_gifts", "total", "gifts"]
    # the overall row exists even when no gift is left
    nothing = sums.sparkSession.range(1).select(F.lit("all").alias("level"), F.lit(0).cast("bigint").alias("gifts"))
    pooled = by_overview_level(E.filter_years(sums, years), figures).unionByName(
        nothing, allowMissingColumns=True).groupBy(*key).agg(*[F.sum(c).alias(c) for c in figures])
    counts = (by_overview_level(E.filter_years(donors, years), ["bucket", "donors"])
              .groupBy(*key, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("donors")).alias("n"))
              .groupBy(F.col("level").alias("_level"), F.col("label").alias("_label")).agg(F.sum("n").alias("n")))
    same = (F.col("level") == F.col("_level")) & F.col("label").eqNullSafe(F.col("_label"))
    return pooled.join(counts, same, "left").select(
        *key, F.col("monetary").cast("decimal(24,2)").alias("total_monetary"),
        F.col("total").cast("decimal(24,2)").alias("total_amount"),
        F.col("gifts").alias("contribution_count"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("unique_contributors"),
        exact_mean(F.col("monetary"), F.coalesce("monetary_gifts", F.lit(0)))
        .cast("decimal(14,2)").alias("avg_contribution"))
