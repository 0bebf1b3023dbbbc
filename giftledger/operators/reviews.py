"""Datasets for people who act on the figures: refunds, limits, split donors, exports.

All of them aggregate gifts per donor before anything is joined to the donor
dimension, so a donor with very many gifts is one row by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.config import DEFAULT_LIMITS, DEFAULT_RULES, ComplianceRules, FederalLimits
from giftledger.functions import rules as R
from giftledger.functions.util import exact_mean, is_present
from giftledger.operators import compliance as CP
from giftledger.operators import enrich as E
from giftledger.operators import names as NM
from giftledger.operators import profile as P
from giftledger.operators.reports import annual_limit

# Political entities that share one yearly limit per party, beside the party's own.
PARTY_ENTITY = "Registered parties"
LOCAL_ENTITIES = ("Electoral district associations", "Candidates", "Nomination contestants")


def entity_limit_breaches(contributions: DataFrame, events: DataFrame, recipients: DataFrame,
                          contributors: DataFrame, limits: FederalLimits = DEFAULT_LIMITS) -> DataFrame:
    """Donors above the yearly limit to a party, or to all its local entities together."""
    gifts = E.fact_with_year_party(contributions, events, recipients, ["contributor_key", "total_amount"],
                                   attrs=("political_party", "political_entity"))
    entity = F.col("political_entity")
    gifts = gifts.withColumn("limit_class", F.when(entity == PARTY_ENTITY, "party")
                             .when(entity.isin(*LOCAL_ENTITIES), "local"))
    keys = ["contributor_key", "political_party", "fiscal_year", "limit_class"]
    totals = gifts.dropna(subset=keys[1:]).groupBy(*keys).agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("class_total"))
    over = totals.withColumn("annual_limit", annual_limit("fiscal_year", limits)).where(
        F.col("class_total") > F.col("annual_limit"))
    return E.with_contributor(over, contributors, ["contributor_name"]).select(
        "contributor_key", "contributor_name", *keys[1:], "class_total", "annual_limit",
        (F.col("class_total") - F.col("annual_limit")).cast("decimal(24,2)").alias("amount_over_limit"))


def refund_worklist(contributions: DataFrame, events: DataFrame, contributors: DataFrame,
                    rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    """What each gift of a donor over the cap gives back, newest gifts first.

    What newer days give back is settled on one row per donor and day; only
    the days that are reached are then ordered gift by gift. So a task holds one
    day of one donor, not all gifts of the donor.
    """
    years = ["contributor_key", "fiscal_year"]
    owed = CP.donor_year_totals(contributions, events).select(
        F.col("contributor_key").alias("_key"), F.col("fiscal_year").alias("_year"),
        R.refund_amount("total_donated_amount", rules).alias("_owed")).where(F.col("_owed") > 0)
    gifts = E.fact_with_year(contributions, events, [
        "contribution_id", "contributor_key", "recipient_id", "contribution_received_date", "monetary_amount",
    ]).where(F.col("monetary_amount") > 0)

    date = F.col("contribution_received_date")
    newer_days = Window.partitionBy(*years).orderBy(date.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    days = gifts.groupBy(*years, date).agg(F.sum("monetary_amount").alias("_day"))
    days = days.withColumn("_newer", F.coalesce(F.sum("_day").over(newer_days), F.lit(0)))
    same_year = (F.col("contributor_key") == F.col("_key")) & F.col("fiscal_year").eqNullSafe(F.col("_year"))
    days = days.join(owed, same_year).where(F.col("_newer") < F.col("_owed")).select(
        "_key", "_year", date.alias("_date"), (F.col("_owed") - F.col("_newer")).alias("_left"))

    reached = gifts.join(days, same_year & date.eqNullSafe(F.col("_date")))
    same_day = Window.partitionBy(*years, date).orderBy(F.col("contribution_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("monetary_amount").over(same_day), F.lit(0))
    refunds = reached.withColumn(
        "gift_refund", F.least(left, F.col("monetary_amount")).cast("decimal(14,2)")).where(F.col("gift_refund") > 0)
    return E.with_contributor(refunds, contributors, ["contributor_name"]).select(
        "contribution_id", "contributor_key", "contributor_name", "fiscal_year", "recipient_id",
        "contribution_received_date", "monetary_amount", "gift_refund",
        (F.col("gift_refund") == F.col("monetary_amount")).alias("is_full_refund"))


def disclosure_export(contributions: DataFrame, events: DataFrame, contributors: DataFrame, run_ts,
                      rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    """Reportable donor-years with the donor's last name as filed (NULL for organisations)."""
    totals = CP.apply_amount_rules(CP.donor_year_totals(contributions, events), rules)
    donors = ["contributor_last_name", "contributor_type", "contributor_city", "contributor_province",
              "contributor_postal_code"]
    listed = E.with_contributor(totals.where(F.col("is_eo_reportable")), contributors, donors)
    return listed.withColumn("_aggregated_at", F.lit(run_ts).cast("timestamp")).select(*CP.DISCLOSURE_COLUMNS)


def donor_year_party_sums(gifts: DataFrame) -> DataFrame:
    """One row per donor, fiscal year and party with the sums that pooled figures are made of."""
    return gifts.groupBy("contributor_key", "fiscal_year", "political_party").agg(
        F.sum("monetary_amount").alias("monetary"), F.count("monetary_amount").alias("monetary_gifts"),
        F.sum("total_amount").alias("total"), F.count(F.lit(1)).alias("gifts"))


def by_overview_level(rows: DataFrame, figures) -> DataFrame:
    """Each row once for every group of the overview that it belongs to, with ``level`` and ``label``."""
    groups = {"all": F.lit(None).cast("string"), "year": F.col("fiscal_year").cast("string"),
              "party": F.col("political_party"), "contributor_type": F.col("contributor_type")}
    return rows.select(*figures, F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), label.alias("label")) for level, label in groups.items()])))


def year_selection_overview(contributions: DataFrame, events: DataFrame, recipients: DataFrame,
                            contributors: DataFrame, years) -> DataFrame:
    """Figures pooled over ``years``: overall, per year, per party and per donor type.

    A donor who gave in several of the years counts once in each row.
    """
    gifts = E.filter_years(E.fact_with_year_party(
        contributions, events, recipients, ["contributor_key", "monetary_amount", "total_amount"],
        attrs=("political_party",)), years)
    per_donor = E.with_contributor(donor_year_party_sums(gifts), contributors, ["contributor_type"])
    rows = by_overview_level(per_donor, ["contributor_key", "monetary", "monetary_gifts", "total", "gifts"])
    # the overall row exists even when no gift is left
    nothing = per_donor.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit(0).cast("bigint").alias("gifts"))
    return rows.unionByName(nothing, allowMissingColumns=True).groupBy("level", "label").agg(
        F.sum("monetary").cast("decimal(24,2)").alias("total_monetary"),
        F.sum("total").cast("decimal(24,2)").alias("total_amount"),
        F.sum("gifts").alias("contribution_count"),
        F.count_distinct("contributor_key").alias("unique_contributors"),
        exact_mean(F.sum("monetary"), F.coalesce(F.sum("monetary_gifts"), F.lit(0)))
        .cast("decimal(14,2)").alias("avg_contribution"))


def totals_as_of_load(contributions: DataFrame, events: DataFrame, recipients: DataFrame) -> DataFrame:
    """What each load added to a party's year, and the figures right after it.

    A donor counts from the first load that holds one of their gifts, so the
    distinct donors so far are a running sum as well.
    """
    gifts = E.fact_with_year_party(contributions, events, recipients,
                                   ["contributor_key", "total_amount", "_ingested_at"], attrs=("political_party",))
    group = ["political_party", "fiscal_year"]
    per_donor = gifts.groupBy("contributor_key", *group, F.col("_ingested_at").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("total_amount").alias("total"))
    first = F.row_number().over(Window.partitionBy("contributor_key", *group).orderBy("loaded_at")) == 1
    loads = per_donor.withColumn("new_donor", first).groupBy("loaded_at", *group).agg(
        F.sum("gifts").alias("added_count"), F.sum("total").cast("decimal(24,2)").alias("added_amount"),
        F.count_if("new_donor").alias("new_donors"))
    so_far = Window.partitionBy(*group).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    return loads.select(
        "loaded_at", *group, "added_count", "added_amount",
        F.sum("added_count").over(so_far).alias("contribution_count"),
        F.sum("added_amount").over(so_far).cast("decimal(24,2)").alias("total_amount"),
        F.sum("new_donors").over(so_far).alias("unique_contributors"))


def value_counts_by_table(tables: dict, requests) -> DataFrame:
    """Frequency tables of several columns; a request is (table, column, LIKE pattern or None)."""
    return reduce(DataFrame.unionByName, [
        P.value_counts(tables[table], column, pattern).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(pattern).cast("string").alias("pattern"), "value", "value_count")
        for table, column, pattern in requests])


def name_variants_after_cleanup(donors: DataFrame) -> DataFrame:
    """Names that the clean-up brings together, with the spellings they were filed under."""
    cleaned = NM.standardize_contributors(donors.withColumn("filed_name", F.col("contributor_name")),
                                          keep_columns=["filed_name"])
    spellings = cleaned.groupBy(F.col("contributor_name").alias("normalized"), "filed_name").agg(
        F.count(F.lit(1)).alias("donors"))
    return spellings.groupBy("normalized").agg(
        F.count("filed_name").alias("variations"), (F.count("filed_name") - 1).alias("variations_resolved"),
        F.sum("donors").alias("donor_count"), F.sort_array(F.collect_list("filed_name")).alias("examples"),
    ).where(F.col("variations") > 1)


def split_donor_review(contributions: DataFrame, events: DataFrame, donors: DataFrame,
                       rules: ComplianceRules = DEFAULT_RULES) -> DataFrame:
    """People of one cleaned name under several donor keys, with their combined yearly giving.

    Namesakes match too, so the rows are for review, not for automatic action.
    """
    person = ["last_name", "first_name"]
    named = NM.standardize_contributors(donors).select(
        "contributor_key", F.col("contributor_last_name").alias("last_name"),
        F.col("contributor_first_name").alias("first_name"),
    ).where(is_present("last_name") & is_present("first_name"))
    several = named.groupBy(*person).agg(F.count(F.lit(1)).alias("_keys")).where(F.col("_keys") > 1)
    named = named.join(several, person, "left_semi")
    years = CP.donor_year_totals(contributions, events).join(named, "contributor_key").groupBy(
        *person, "fiscal_year").agg(
        F.sort_array(F.collect_list("contributor_key")).alias("donor_keys"),
        F.sum("total_donated_amount").cast("decimal(24,2)").alias("combined_total"),
        F.max("total_donated_amount").alias("largest_single_total"))
    combined, single = R.cap_status("combined_total", rules), R.cap_status("largest_single_total", rules)
    return years.withColumns({"combined_cap_status": combined,
                              "hidden_over_cap": (combined == R.OVER_CAP) & (single != R.OVER_CAP)})
