"""Split cleaned filing rows into the star schema.

Each dimension keeps one row per key, taking its values from the key's
*smallest* row (columns compared in a fixed order, text by code point, NULL
after any value). That is a deterministic choice, so re-runs and retried tasks
give the same tables. The choice is one ``min(struct)`` aggregate: partial
aggregation on the map side means a donor with millions of gifts sends one
row per map task to the shuffle, not millions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions.keys import contributor_key, event_key
from giftledger.schemas import (
    CONTRIBUTION_COLUMNS,
    CONTRIBUTOR_COLUMNS,
    EVENT_COLUMNS,
    RECIPIENT_COLUMNS,
)

RECIPIENT_ORDER = (
    "recipient",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_entity",
    "political_party_of_recipient",
    "electoral_district",
)

CONTRIBUTOR_ORDER = (
    "contributor_type",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_province",
    "contributor_postal_code",
)

EVENT_ORDER = ("electoral_event", "fiscal_election_date")


# Keys of 64 hexadecimal digits, which are shuffled as 32 bytes.
HASH_KEYS = ("contributor_key", "electoral_event_key")


def smallest_row(df: DataFrame, keys, order) -> DataFrame:
    """Per ``keys``, the values of ``order`` from the smallest row, NULLs last.

    First the distinct (key, values) combinations are taken with a hash
    aggregate, which collapses a donor's thousands of gifts to the handful of
    spellings they were filed under; only those go through the sort-based
    ``min`` over a struct. Each column is preceded by its NULL flag inside the
    struct, so a NULL compares after any value.
    """
    hashes = [k for k in keys if k in HASH_KEYS]
    variants = df.select(*keys, *order).withColumns({k: F.unhex(k) for k in hashes}).distinct()
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    best = F.min(F.struct(*fields)).alias("_best")
    return variants.groupBy(*keys).agg(best).select(
        *[F.lower(F.hex(k)).alias(k) if k in hashes else k for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order])


def with_keys(clean: DataFrame) -> DataFrame:
    """Add ``contributor_key`` and ``electoral_event_key`` to cleaned rows."""
    return clean.withColumns(
        {"contributor_key": contributor_key(), "electoral_event_key": event_key()}
    )


def recipients(clean: DataFrame) -> DataFrame:
    """One row per recipient id (NULL ids form one row)."""
    best = smallest_row(clean, ["recipient_id"], RECIPIENT_ORDER)
    renamed = best.withColumnsRenamed({"recipient": "recipient_name",
                                       "political_party_of_recipient": "political_party"})
    return renamed.select(*RECIPIENT_COLUMNS)


def contributors(keyed: DataFrame) -> DataFrame:
    """One row per contributor key."""
    return smallest_row(keyed, ["contributor_key"], CONTRIBUTOR_ORDER).select(*CONTRIBUTOR_COLUMNS)


def electoral_events(keyed: DataFrame) -> DataFrame:
    """One row per event key, with the fiscal year of its date."""
    best = smallest_row(keyed, ["electoral_event_key"], EVENT_ORDER)
    return best.withColumn("fiscal_year", F.year("fiscal_election_date")).select(*EVENT_COLUMNS)


def contributions(keyed: DataFrame, transformed_at: _dt.datetime | None = None) -> DataFrame:
    """The fact: one row per cleaned row, with a unique BIGINT id.

    ``monotonically_increasing_id`` needs no shuffle; it is stable because the
    input is a materialised table, so a retried task sees the same partition.
    """
    ts = transformed_at or _dt.datetime.now(_dt.timezone.utc)
    return keyed.withColumns(
        {
            "contribution_id": F.monotonically_increasing_id(),
            "_transformed_at": F.lit(ts).cast("timestamp"),
        }
    ).select(*CONTRIBUTION_COLUMNS)
