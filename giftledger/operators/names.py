"""Donor-name clean-up of the donor dimension, its variants report and metrics.

The clean-up is a projection: one row out per row in, keys untouched, so it
never shuffles. Keys are deliberately *not* recomputed from cleaned names:
they identify donors as filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions import names as N
from giftledger.functions.standardize import normalize_postal_code
from giftledger.functions.util import is_present
from giftledger.schemas import CONTRIBUTOR_COLUMNS


def standardize_contributors(df: DataFrame, unicode_letters: bool = False, keep_columns=()) -> DataFrame:
    """Clean first/last/middle names, rebuild the full name, normalise postal codes.

    ``keep_columns`` are further columns of ``df`` to pass on unchanged."""
    parts = df.withColumns(
        {
            "contributor_first_name": N.clean_alpha("contributor_first_name", unicode_letters),
            "contributor_last_name": N.clean_alpha("contributor_last_name", unicode_letters),
            "contributor_middle_initial": N.clean_initial("contributor_middle_initial", unicode_letters),
        }
    )
    out = parts.withColumns(
        {
            "contributor_name": N.build_full_name(
                "contributor_first_name", "contributor_middle_initial", "contributor_last_name",
                "contributor_name", unicode_letters),
            "contributor_postal_code": normalize_postal_code("contributor_postal_code"),
        }
    )
    return out.select(*CONTRIBUTOR_COLUMNS, *keep_columns)


def raw_normalized_name() -> F.Column:
    """The full name from the *uncleaned* parts (case kept), or the reduced name."""
    return N.build_full_name("contributor_first_name", "contributor_middle_initial",
                             "contributor_last_name", "contributor_name")


def name_variants(df: DataFrame) -> DataFrame:
    """Normalised names filed under more than one spelling, most variations first.

    The variations of one normalised name are bounded by its spellings; the
    distinct (normalised, spelling) pairs are reduced before collecting.
    """
    pairs = df.select(raw_normalized_name().alias("normalized"), "contributor_name").where(
        F.col("contributor_name").isNotNull()).distinct()
    groups = pairs.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variations"),
        F.sort_array(F.collect_list("contributor_name")).alias("examples"),
    )
    return groups.where(F.col("variations") > 1).orderBy(F.col("variations").desc(), "normalized")


def standardization_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before-and-after figures of the clean-up as one row.

    Both sides are tagged and scanned together by a single aggregate.
    """
    cols = ["contributor_name", "contributor_first_name", "contributor_last_name",
            "contributor_postal_code"]
    both = before.select(F.lit(True).alias("_before"), *cols).unionByName(
        after.select(F.lit(False).alias("_before"), *cols))
    side_b, side_a = F.col("_before"), ~F.col("_before")
    name = F.col("contributor_name")
    has_space = F.coalesce(F.col("contributor_postal_code").rlike(r"\s"), F.lit(False))
    rebuilt = is_present("contributor_first_name") & is_present("contributor_last_name")

    def distinct_names(side):
        # distinct names of one side, NULL counted as one value when it occurs
        return F.count_distinct(F.when(side, name)) + F.coalesce(
            F.max((side & name.isNull()).cast("int")), F.lit(0))

    row = both.agg(
        F.count_if(side_b).alias("total_rows"),
        distinct_names(side_b).alias("distinct_names_before"),
        distinct_names(side_a).alias("distinct_names_after"),
        F.count_if(side_a & rebuilt).alias("rebuilt_count"),
        F.count_if(side_a & ~rebuilt).alias("fallback_count"),
        F.count_if(side_b & has_space).alias("postal_with_space_before"),
        F.count_if(side_a & has_space).alias("postal_with_space_after"),
    )
    return row.select(
        "total_rows", "distinct_names_before", "distinct_names_after",
        (F.col("distinct_names_before") - F.col("distinct_names_after")).alias("names_resolved"),
        "rebuilt_count", "fallback_count", "postal_with_space_before", "postal_with_space_after",
    )
