"""Donors that belong together: by shared details, or by names one typing error apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.functions.names import collapse_spaces
from giftledger.functions.util import is_present
from giftledger.operators.components import connected_components
from giftledger.operators.names import standardize_contributors
from giftledger.operators.skew import join_weighted
from giftledger.sources.tables import stage

#: Details that tie donors together when all of a row's columns are filled in and equal.
LINKING_DETAILS = (
    ("contributor_postal_code", "contributor_city"),
    ("contributor_first_name", "contributor_last_name", "contributor_province"),
)


def linked_donor_groups(donors: DataFrame, details=LINKING_DETAILS) -> DataFrame:
    """``group_key`` (the smallest donor key) and ``group_size`` of every donor's circle.

    Donors are numbered, and each is tied to the lowest number that has the same details,
    so an address that a third of all donors share adds one edge for each of them, and
    only numbers travel while the circles are sought. Details of a single donor add none.
    """
    clean = standardize_contributors(donors).where(F.col("contributor_key").isNotNull())
    columns = dict.fromkeys(c for detail in details for c in detail)
    numbered, _ = stage(clean.select("contributor_key", *columns).withColumn("donor", F.monotonically_increasing_id()), "numbered_donors")
    ties = [_ties_to_first(numbered, ["contributor_key"]),
            *[_ties_to_first(numbered.where(_all_present(detail)), detail) for detail in details]]
    found = connected_components(reduce(DataFrame.unionByName, ties)).withColumnsRenamed({"node": "donor", "component": "circle"})
    circles, _ = stage(numbered.select("contributor_key", "donor").join(found, "donor", "left").select(
        "contributor_key", F.coalesce("circle", "donor").alias("circle")), "donor_circles")
    sizes, _ = stage(circles.groupBy("circle").agg(F.min("contributor_key").alias("group_key"), F.count(F.lit(1)).alias("group_size")),
                     "circle_sizes")
    return join_weighted(circles, sizes.withColumn("donors", F.col("group_size")), ["circle"], "donors").select(
        "contributor_key", "group_key", "group_size")


def _ties_to_first(numbered: DataFrame, detail) -> DataFrame:
    """Edges from each donor to the first one with the same ``detail``."""
    shared, _ = stage(numbered.groupBy(*detail).agg(F.min("donor").alias("first"), F.count(F.lit(1)).alias("donors")).where("donors > 1"),
                      "shared_details")
    return join_weighted(numbered.select("donor", *detail), shared, detail, "donors").select(
        F.col("donor").alias("a"), F.col("first").alias("b"))


def _all_present(columns) -> Column:
    present = F.lit(True)
    for c in columns:
        present = present & is_present(c)
    return present


def mistyped_names(donors: DataFrame) -> DataFrame:
    """Pairs of different donor names exactly one edit apart, with the donors that have each.

    Every name is filed under itself with one character left out. Two names that differ in one
    character meet where it is left out, and a name with a character too many meets the
    other one itself. So only near names are ever compared, and few can meet in one
    place: no more than there are letters.
    """
    clean = standardize_contributors(donors).where(_all_present(["contributor_first_name", "contributor_last_name"]))
    name = collapse_spaces(F.concat_ws(" ", "contributor_first_name", "contributor_last_name"))
    names, _ = stage(clean.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("donors")), "names")
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    left_out = F.expr("concat(substring(name, 1, at - 1), substring(name, at + 1))")
    shorter = names.select("name", "donors", at).withColumn("rest", left_out)
    shorter, _ = stage(shorter, "names_less_one")
    other = shorter.select("at", "rest", F.col("name").alias("name_b"), F.col("donors").alias("donors_b"))
    replaced = shorter.join(other, ["at", "rest"]).where("name < name_b").select(
        F.col("name").alias("name_a"), "name_b", F.col("donors").alias("donors_a"), "donors_b")
    whole = names.select(F.col("name").alias("rest"), F.col("donors").alias("rest_donors"))
    longer = shorter.join(whole, "rest")
    first = F.col("rest") < F.col("name")
    added = longer.select(F.least("name", "rest").alias("name_a"), F.greatest("name", "rest").alias("name_b"),
                          F.when(first, F.col("rest_donors")).otherwise(F.col("donors")).alias("donors_a"),
                          F.when(first, F.col("donors")).otherwise(F.col("rest_donors")).alias("donors_b"))
    return replaced.unionByName(added).distinct()
