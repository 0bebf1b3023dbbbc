"""Declared schemas of the raw table, the star schema and the quality log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 source columns of a filing record, in CSV order.
SOURCE_COLUMNS = (
    "political_entity",
    "recipient_id",
    "recipient",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_party_of_recipient",
    "electoral_district",
    "electoral_event",
    "fiscal_election_date",
    "form_id",
    "financial_report",
    "part_number_of_return",
    "financial_report_part",
    "contributor_type",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_province",
    "contributor_postal_code",
    "contribution_received_date",
    "monetary_amount",
    "non_monetary_amount",
    "contribution_given_through",
    "leadership_contestant",
)

LINEAGE_COLUMNS = ("_source_file", "_ingested_at")

# The sixteen free-text columns that get mojibake repair.
REPAIRED_COLUMNS = (
    "political_entity",
    "recipient",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_party_of_recipient",
    "electoral_district",
    "electoral_event",
    "financial_report",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_postal_code",
    "leadership_contestant",
)

SENTINEL_COLUMNS = ("electoral_event", "contribution_given_through", "leadership_contestant")
DATE_COLUMNS = ("fiscal_election_date", "contribution_received_date")
AMOUNT_COLUMNS = ("monetary_amount", "non_monetary_amount")

# Seven categorical raw columns used by profiling.
CATEGORICAL_COLUMNS = (
    "political_entity",
    "electoral_event",
    "contributor_type",
    "contributor_province",
    "political_party_of_recipient",
    "contribution_given_through",
    "financial_report_part",
)

# The thirteen province and territory codes.
PROVINCE_CODES = ("AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE", "QC", "SK", "YT")

RAW_SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])
RAW_SCHEMA = T.StructType(
    RAW_SOURCE_SCHEMA.fields
    + [
        T.StructField("_source_file", T.StringType(), True),
        T.StructField("_ingested_at", T.TimestampType(), True),
    ]
)

RECIPIENT_COLUMNS = (
    "recipient_id",
    "recipient_name",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_entity",
    "political_party",
    "electoral_district",
)

CONTRIBUTOR_COLUMNS = (
    "contributor_key",
    "contributor_type",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_province",
    "contributor_postal_code",
)

EVENT_COLUMNS = ("electoral_event_key", "electoral_event", "fiscal_election_date", "fiscal_year")

CONTRIBUTION_COLUMNS = (
    "contribution_id",
    "recipient_id",
    "contributor_key",
    "electoral_event_key",
    "form_id",
    "financial_report",
    "part_number_of_return",
    "financial_report_part",
    "contribution_received_date",
    "monetary_amount",
    "non_monetary_amount",
    "total_amount",
    "leadership_contestant",
    "_source_file",
    "_ingested_at",
    "_transformed_at",
)

QUALITY_LOG_COLUMNS = ("check_name", "status", "detail", "checked_at", "phase", "run_start")
QUALITY_LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in QUALITY_LOG_COLUMNS]
)
