"""Giving over time and per recipient: peaks, changes of cap status, dependence on large donors.

Everything is summed per donor and day, load or recipient first, so a donor or
recipient with a large share of all gifts is a few rows by the time that rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_RULES, ComplianceRules
from giftledger.functions import rules as R
from giftledger.functions.util import percent
from giftledger.operators import enrich as E

MONEY = "decimal(14,2)"


def thirty_day_peaks(contributions: DataFrame, contributors: DataFrame, days: int = 30) -> DataFrame:
    """The most each donor gave within any ``days`` consecutive days, and when that began.

    Only dated gifts above zero count. As all amounts are positive, some best window
    starts on a day on which the donor gave; the earliest is kept.
    """
    day = F.col("contribution_received_date")
    per_day = contributions.where((F.col("monetary_amount") > 0) & day.isNotNull()).groupBy(
        "contributor_key", day.alias("peak_start")).agg(
        F.sum("monetary_amount").alias("amount"), F.count(F.lit(1)).alias("gifts"), F.max("monetary_amount").alias("largest"))
    donor = Window.partitionBy("contributor_key")
    ahead = donor.orderBy(F.unix_date("peak_start")).rangeBetween(0, days - 1)
    windows = per_day.select(
        "contributor_key", "peak_start", F.sum("amount").over(ahead).cast("decimal(22,2)").alias("peak_amount"),
        F.sum("gifts").over(ahead).alias("gift_count"), F.max("largest").over(ahead).alias("largest_gift"))
    best = windows.withColumn("_n", F.row_number().over(donor.orderBy(F.desc("peak_amount"), "peak_start"))).where("_n = 1")
    return E.with_contributor(best, contributors, ["contributor_name"]).select(
        "contributor_key", "contributor_name", "peak_start", "peak_amount", "gift_count", "largest_gift")


def cap_status_changes(contributions: DataFrame, events: DataFrame, contributors: DataFrame,
                       rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    """Donors and fiscal years whose cap status a load changed, with the status before and after.

    All gifts with one ``_ingested_at`` are one load; a donor starts under the cap.
    """
    gifts = E.fact_with_year(contributions, events, ["contributor_key", "monetary_amount", "_ingested_at"])
    per_load = gifts.groupBy("contributor_key", "fiscal_year", F.col("_ingested_at").alias("loaded_at")).agg(
        F.sum("monetary_amount").alias("amount"))
    loads = Window.partitionBy("contributor_key", "fiscal_year").orderBy("loaded_at")
    after = per_load.withColumn("total_donated_amount", F.sum("amount").over(
        loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY))
    status = after.withColumn("cap_status", R.cap_status("total_donated_amount", rules))
    changes = status.withColumn("previous_status", F.lag("cap_status", 1, R.UNDER_CAP).over(loads)).where(
        "previous_status != cap_status")
    return E.with_contributor(changes, contributors, ["contributor_name"]).select(
        "loaded_at", "contributor_key", "contributor_name", "fiscal_year", "previous_status", "cap_status",
        "total_donated_amount", R.refund_amount("total_donated_amount", rules).alias("refund_amount"))


def recipient_summary(contributions: DataFrame, events: DataFrame, recipients: DataFrame) -> DataFrame:
    """What each recipient raised per fiscal year, from how many donors, and the largest donor's share."""
    gifts = E.fact_with_year(contributions, events, ["recipient_id", "contributor_key", "monetary_amount", "total_amount"])
    keys = ["recipient_id", "fiscal_year"]
    per_donor = gifts.groupBy(*keys, "contributor_key").agg(
        F.sum("monetary_amount").alias("monetary"), F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("gifts"))
    totals = per_donor.groupBy(*keys).agg(
        F.sum("monetary").cast(MONEY).alias("total_monetary"), F.sum("amount").cast(MONEY).alias("total_amount"),
        F.sum("gifts").alias("contribution_count"), F.count("contributor_key").alias("unique_contributors"),
        F.max("amount").cast(MONEY).alias("largest_donor_amount"))
    attrs = ["recipient_name", "political_entity", "political_party", "electoral_district"]
    share = F.when(F.col("total_amount") > 0, percent("largest_donor_amount", "total_amount")).cast("decimal(24,2)")
    return E.with_recipient(totals, recipients, attrs).select(
        *keys, *attrs, "total_monetary", "total_amount", "contribution_count", "unique_contributors",
        "largest_donor_amount", share.alias("largest_donor_pct"))
