"""Shared pieces of the stage jobs: table names, run timestamps, reports."""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from giftledger.schemas import (
    CONTRIBUTION_COLUMNS,
    CONTRIBUTOR_COLUMNS,
    EVENT_COLUMNS,
    RAW_SCHEMA,
    RECIPIENT_COLUMNS,
)
from giftledger.sources.tables import read_table, require_columns

log = logging.getLogger("giftledger")

RAW_TABLE = "filing_rows"
LANDING_TABLE = "landing_lines"
CONTRIBUTIONS = "silver_contributions"
CONTRIBUTORS = "silver_contributors"
RECIPIENTS = "silver_recipients"
EVENTS = "silver_events"
QUALITY_LOG = "data_quality_log"


def run_timestamp() -> _dt.datetime:
    """One timestamp for a whole stage run (UTC, second precision)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


@dataclass
class Star:
    """The four star-schema tables."""

    contributions: DataFrame
    contributors: DataFrame
    recipients: DataFrame
    events: DataFrame


def read_star(spark: SparkSession, root: str) -> Star:
    """The four star tables under ``root``, each checked for its declared columns."""
    return Star(
        contributions=require_columns(read_table(spark, root, CONTRIBUTIONS), CONTRIBUTION_COLUMNS,
                                      CONTRIBUTIONS),
        contributors=require_columns(read_table(spark, root, CONTRIBUTORS), CONTRIBUTOR_COLUMNS,
                                     CONTRIBUTORS),
        recipients=require_columns(read_table(spark, root, RECIPIENTS), RECIPIENT_COLUMNS, RECIPIENTS),
        events=require_columns(read_table(spark, root, EVENTS), EVENT_COLUMNS, EVENTS),
    )


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table under ``root``, checked for the 27 source and 2 lineage columns."""
    return require_columns(read_table(spark, root, RAW_TABLE), RAW_SCHEMA.fieldNames(), RAW_TABLE)
