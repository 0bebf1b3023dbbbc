"""Deduplicate and clean raw filing rows.

The steps run in a fixed order because the order changes the keys:
deduplicate on the raw text, repair text, strip the BOM, standardise the
address, nullify sentinels, fix the year typo, cast, derive measures.

Every step is a projection of built-in expressions, so after the one
deduplicating aggregate the whole clean-up runs inside a single
whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions import standardize as S
from giftledger.functions.text import (
    canonicalize_label,
    repair_montreal_variants,
    replace_garbled_literals,
    strip_bom,
    undo_latin1_once,
)
from giftledger.schemas import (
    AMOUNT_COLUMNS,
    LINEAGE_COLUMNS,
    REPAIRED_COLUMNS,
    SENTINEL_COLUMNS,
    SOURCE_COLUMNS,
)
from giftledger.sources.tables import broadcast_if_small


# Landing files up to this number are numbered by a broadcast table (about 150 bytes each).
BROADCAST_LOADS = 200_000


def drop_exact_duplicates(raw: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equals NULL).

    Values are compared exactly, so rows that differ by a space both stay.
    The kept lineage is the copy with the smallest ``_source_file``, then
    ``_ingested_at``. While grouping, a number in that order stands for both: numbers
    are aggregated by hashing, where texts would need a sort of all rows. Map-side
    partial aggregation collapses repeats before the shuffle, so even a row copied
    millions of times costs one row per map task.
    """
    loads = raw.select(*[F.col(c).alias(f"_{c}") for c in LINEAGE_COLUMNS]).distinct()
    in_order = Window.orderBy(*[f"_{c}" for c in LINEAGE_COLUMNS])
    loads = broadcast_if_small(loads.withColumn("_load", F.row_number().over(in_order)), BROADCAST_LOADS)
    same_load = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINEAGE_COLUMNS]
    kept = raw.join(loads, same_load).groupBy(*columns).agg(F.min("_load").alias("_load"))
    return kept.join(loads, "_load").select(*columns, *[F.col(f"_{c}").alias(c) for c in LINEAGE_COLUMNS])


def repair_text_columns(df: DataFrame, columns=REPAIRED_COLUMNS, passes: int = 2,
                        drop_circumflex_a: bool = True, guard: str = "Ã") -> DataFrame:
    """Mojibake repair of ``columns``: one projection per pass so each pass is
    computed once per value, then ``Â`` removed and spaces trimmed. Pass
    ``columns=None`` to repair every string column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    for _ in range(passes):
        df = df.withColumns({c: undo_latin1_once(c, guard) for c in columns})
    final = {}
    for c in columns:
        v = F.col(c)
        if drop_circumflex_a:
            v = F.replace(v, F.lit("Â"), F.lit(""))
        final[c] = F.trim(v)
    return df.withColumns(final)


def standardize_address(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "contributor_province": S.standardize_province("contributor_province"),
            "contributor_postal_code": S.normalize_postal_code("contributor_postal_code"),
            "contributor_city": S.normalize_city("contributor_city"),
        }
    )


def cast_columns(df: DataFrame) -> DataFrame:
    """Dates, amounts and the recipient id; anything malformed becomes NULL."""
    casts = {
        "fiscal_election_date": S.parse_date("fiscal_election_date"),
        "contribution_received_date": S.parse_date("contribution_received_date"),
        "recipient_id": S.parse_int_id("recipient_id"),
    }
    casts.update({c: S.parse_amount(c) for c in AMOUNT_COLUMNS})
    return df.withColumns(casts)


def derive_measures(df: DataFrame) -> DataFrame:
    """``total_amount`` = monetary + non-monetary with NULL as 0 (decimal(13,2));
    ``fiscal_year`` = year of the fiscal/election date."""
    zero = F.lit(0).cast("decimal(12,2)")
    total = F.coalesce("monetary_amount", zero) + F.coalesce("non_monetary_amount", zero)
    return df.withColumns({"total_amount": total, "fiscal_year": F.year("fiscal_election_date")})


# Columns that get the opt-in literal replacements of garbled é, è and É.
LITERAL_REPAIR_COLUMNS = ("political_party_of_recipient", "electoral_district", "recipient",
                          "recipient_last_name", "electoral_event")


def apply_optional_repairs(df: DataFrame, literals: bool = False, party_labels: bool = False,
                           montreal: bool = False) -> DataFrame:
    """Opt-in repairs: literal replacements, canonical party labels, Montréal spellings."""
    if literals:
        df = df.withColumns({c: replace_garbled_literals(c) for c in LITERAL_REPAIR_COLUMNS})
    if party_labels:
        df = df.withColumn("political_party_of_recipient",
                           canonicalize_label("political_party_of_recipient"))
    if montreal:
        df = df.withColumn("contributor_city", repair_montreal_variants("contributor_city"))
    return df


def clean_rows(dedup: DataFrame, passes: int = 2, drop_circumflex_a: bool = True,
               literals: bool = False, party_labels: bool = False,
               montreal: bool = False, keep=()) -> DataFrame:
    """All cleaning steps after deduplication, in the scheduled order.

    The three opt-in repairs, when asked for, run right after the text repair.
    ``keep`` names further columns to pass on unchanged.
    """
    df = repair_text_columns(dedup, passes=passes, drop_circumflex_a=drop_circumflex_a)
    df = apply_optional_repairs(df, literals, party_labels, montreal)
    df = df.withColumn("political_entity", strip_bom("political_entity"))
    df = standardize_address(df)
    df = df.withColumns({c: S.nullify_sentinels(c) for c in SENTINEL_COLUMNS})
    df = df.withColumn("contribution_received_date", S.fix_year_typo("contribution_received_date"))
    df = cast_columns(df)
    df = derive_measures(df)
    return df.select(*SOURCE_COLUMNS, *LINEAGE_COLUMNS, "total_amount", "fiscal_year", *keep)


def clean_filing_rows(raw: DataFrame, passes: int = 2, drop_circumflex_a: bool = True,
                      **optional_repairs) -> DataFrame:
    """Deduplicate, then clean raw filing rows (lazy; see ``plans.star``)."""
    return clean_rows(drop_exact_duplicates(raw), passes, drop_circumflex_a, **optional_repairs)


# Columns whose values a cleaning rule can turn into NULL.
PARSED_COLUMNS = ("recipient_id", "fiscal_election_date", "contribution_received_date", "contributor_province",
                  *AMOUNT_COLUMNS)


def cleaning_losses(raw: DataFrame, columns=PARSED_COLUMNS) -> DataFrame:
    """Filled-in raw values that cleaning turns into NULL, with the records and money they touch.

    Repeated records count once. ``total_amount`` sums what the cleaned records hold, so an
    amount that was lost itself adds nothing.
    """
    before = {f"_raw_{c}": F.col(c) for c in columns}
    cleaned = clean_rows(drop_exact_duplicates(raw).withColumns(before), keep=list(before))
    lost = [F.when(F.col(f"_raw_{c}").rlike(r"\S") & F.col(c).isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value"))) for c in columns]
    return (cleaned.select("total_amount", F.inline(F.array_compact(F.array(*lost))))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("record_count"), F.sum("total_amount").cast("decimal(23,2)").alias("total_amount")))
