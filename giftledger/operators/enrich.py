"""Attach dimension attributes to contributions.

Recipients and events are small, bounded dimensions (hundreds to a few
thousand rows) and are broadcast after a row-count check, so these joins are
map-side and immune to the skew of the fact (one recipient holds a tenth of
all gifts). The donor dimension grows with the data; Spark picks its join
from size statistics (and adaptive execution from run-time sizes), and
wherever a result is per donor the join is done *after* aggregating, on one
row per donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.skew import join_spreading_hot_keys
from giftledger.sources.tables import broadcast_if_small

# Row bound under which the bounded dimensions (recipients, events) are broadcast.
SMALL_DIMENSION_ROWS = 100_000

RECIPIENT_ATTRS = ("political_party", "electoral_district", "political_entity")
DONOR_ATTRS = ("contributor_type", "contributor_name", "contributor_province")


def with_fiscal_year(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``fiscal_year`` from the event dimension (NULL when unmatched)."""
    dim = broadcast_if_small(events.select("electoral_event_key", "fiscal_year"), SMALL_DIMENSION_ROWS)
    return fact.join(dim, "electoral_event_key", "left")


def with_recipient(fact: DataFrame, recipients: DataFrame, attrs=RECIPIENT_ATTRS) -> DataFrame:
    """Add recipient attributes; a NULL ``recipient_id`` matches nothing.

    The recipient table holds one row per id (the star build guarantees it),
    so the join never repeats a gift.
    """
    dim = recipients.select("recipient_id", *attrs).where(F.col("recipient_id").isNotNull())
    return fact.join(broadcast_if_small(dim, SMALL_DIMENSION_ROWS), "recipient_id", "left")


def with_contributor(df: DataFrame, contributors: DataFrame, attrs=DONOR_ATTRS) -> DataFrame:
    """Add donor attributes by ``contributor_key``.

    The donor table grows with the data, so no broadcast is forced: Spark
    broadcasts it only when its size estimate is under the broadcast
    threshold, and adaptive execution switches a shuffle join to a broadcast
    at run time when the real size turns out small (or splits a hot key).
    """
    return df.join(contributors.select("contributor_key", *attrs), "contributor_key", "left")


def with_contributor_of_gifts(gifts: DataFrame, contributors: DataFrame, attrs=DONOR_ATTRS) -> DataFrame:
    """Add donor attributes to single gifts, of which one donor may hold a large share.

    A donor table of up to ``SMALL_DIMENSION_ROWS`` rows is broadcast. Beyond that, the
    gifts of the busiest donors stay where they are read, and only the others are shuffled."""
    dim = contributors.select("contributor_key", *attrs)
    small = broadcast_if_small(dim, SMALL_DIMENSION_ROWS)
    if small is not dim:
        return gifts.join(small, "contributor_key", "left")
    return join_spreading_hot_keys(gifts, dim, "contributor_key")


def with_contributor_for_few(df: DataFrame, contributors: DataFrame, attrs=DONOR_ATTRS) -> DataFrame:
    """Add donor attributes to a result with a known small number of rows
    (a top-k). The donor table is first cut down to the result's keys with a
    semi-join against a broadcast of those keys, so the donor dimension is
    never shuffled or broadcast whole."""
    keys = F.broadcast(df.select("contributor_key").distinct())
    dim = contributors.select("contributor_key", *attrs).join(keys, "contributor_key", "left_semi")
    return df.join(F.broadcast(dim), "contributor_key", "left")


ENRICHED_COLUMNS = (
    "contribution_id",
    "recipient_id",
    "contributor_key",
    "fiscal_year",
    "political_party",
    "electoral_district",
    "political_entity",
    "contributor_type",
    "contributor_name",
    "contributor_province",
    "contribution_received_date",
    "monetary_amount",
    "non_monetary_amount",
    "total_amount",
)


def enrich_contributions(contributions: DataFrame, recipients: DataFrame, events: DataFrame,
                         contributors: DataFrame) -> DataFrame:
    """Every contribution with party, district, entity, fiscal year and donor attributes."""
    df = with_fiscal_year(contributions, events)
    df = with_recipient(df, recipients)
    df = with_contributor_of_gifts(df, contributors)
    return df.select(*ENRICHED_COLUMNS)


def fact_with_year(contributions: DataFrame, events: DataFrame, columns) -> DataFrame:
    """Only the fact columns a summary needs, plus ``fiscal_year``."""
    cols = list(dict.fromkeys(["electoral_event_key", *columns]))
    return with_fiscal_year(contributions.select(*cols), events)


def fact_with_year_party(contributions: DataFrame, events: DataFrame, recipients: DataFrame,
                         columns, attrs=RECIPIENT_ATTRS) -> DataFrame:
    """Fact columns plus fiscal year and recipient attributes (map-side joins)."""
    cols = list(dict.fromkeys(["recipient_id", *columns]))
    return with_recipient(fact_with_year(contributions, events, cols), recipients, attrs)


def filter_years(df: DataFrame, years=None, column: str = "fiscal_year") -> DataFrame:
    """Keep rows whose year is in ``years``; no filter when ``years`` is None."""
    if years is None:
        return df
    return df.where(F.col(column).isin(list(years)))
