"""Every version of a donor's filed details, edition by edition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.schemas import CONTRIBUTOR_COLUMNS

DETAILS = tuple(c for c in CONTRIBUTOR_COLUMNS if c != "contributor_key")


def first_edition(donors: DataFrame, number: int = 1) -> DataFrame:
    """The history that begins with one edition of the donor dimension."""
    return donors.select(
        "contributor_key", F.lit(1).alias("version"), F.lit(number).alias("first_edition"), F.lit(number).alias("last_edition"),
        F.lit(True).alias("is_current"), F.array().cast("array<string>").alias("changed_columns"), *DETAILS)


def take_edition(history: DataFrame, donors: DataFrame, number: int) -> DataFrame:
    """The history with edition ``number`` taken in; unchanged if it already goes that far.

    A donor's version goes on while the details stay the same (NULL equals NULL). Other details, or
    a gap in the editions that hold the donor, begin a new one. Reads the history and
    the new edition only.
    """
    if (history.agg(F.max("last_edition")).first()[0] or 0) >= number:
        return history
    donor = Window.partitionBy("contributor_key")
    new = donors.select("contributor_key", F.struct(*DETAILS).alias("_new"))
    rows = (history.withColumn("_latest", F.col("version") == F.max("version").over(donor))
            .join(new, "contributor_key", "full"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in DETAILS])
    known, filed = F.col("version").isNotNull(), F.col("_new").isNotNull()
    goes_on = F.col("_latest") & filed & same & (F.col("last_edition") == number - 1)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in DETAILS]))
    last = F.when(goes_on, number).otherwise(F.col("last_edition"))

    def version(n, begin, end, columns, details):
        return F.struct(n.cast("int").alias("version"), begin.cast("int").alias("first_edition"), end.cast("int").alias("last_edition"),
                        (end == number).alias("is_current"), columns.alias("changed_columns"), *details)

    kept = F.when(known, version(F.col("version"), F.col("first_edition"), last, F.col("changed_columns"), [F.col(c) for c in DETAILS]))
    begun = F.when(filed & (~known | F.col("_latest")) & ~F.coalesce(goes_on, F.lit(False)), version(
        F.coalesce("version", F.lit(0)) + 1, F.lit(number), F.lit(number),
        F.when(known, changed).otherwise(F.array().cast("array<string>")), [F.col(f"_new.{c}").alias(c) for c in DETAILS]))
    return rows.select("contributor_key", F.inline(F.array_compact(F.array(kept, begun))))
