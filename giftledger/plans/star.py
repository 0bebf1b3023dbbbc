"""Raw filing rows → cleaned star schema (four tables).

The cleaned rows are computed once and written as a staging table; all four
outputs read that table, so the deduplicating shuffle runs once per job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import clean as C
from giftledger.operators import star as ST
from giftledger.plans.common import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    EVENTS,
    RECIPIENTS,
    log,
    read_raw,
    run_timestamp,
)
from giftledger.sources.layout import file_ranges, laid_out_by_all
from giftledger.sources.tables import (
    remove_staged,
    read_table,
    row_counts,
    scratch_folder,
    stage,
    table_path,
    write_table,
    write_tables,
)


def build_star_schema_tables(raw: DataFrame, out_root: str,
                             transformed_at: _dt.datetime | None = None,
                             layout: bool = True) -> dict:
    """Write recipients, contributors, events and contributions under ``out_root``.

    Returns the stage report: raw, distinct and removed row counts and the
    row count of each written table.
    """
    spark = raw.sparkSession
    ts = transformed_at or run_timestamp()
    keyed, staged_at = stage(ST.with_keys(C.clean_filing_rows(raw)), "clean_filing_rows")
    try:
        report = _write_star(spark, raw, keyed, out_root, ts, layout)
    finally:
        remove_staged(spark, staged_at)
    log.info("star schema written to %s: %s", out_root, report)
    return report


def _write_star(spark, raw: DataFrame, keyed: DataFrame, out_root: str, ts, layout: bool) -> dict:
    total = raw.count()
    distinct = keyed.count()

    # recipients and events are bounded dimensions: one sorted file each
    write_tables([
        (ST.recipients(keyed), table_path(out_root, RECIPIENTS),
         {"layout": ["recipient_id"] if layout else None, "bounded": True}),
        (ST.contributors(keyed), table_path(out_root, CONTRIBUTORS), {}),
        (ST.electoral_events(keyed), table_path(out_root, EVENTS),
         {"layout": ["electoral_event_key"] if layout else None, "bounded": True}),
        (ST.contributions(keyed, ts), table_path(out_root, CONTRIBUTIONS),
         {"layout": ["contribution_received_date"] if layout else None,
          "tiebreak": "contribution_id"}),
    ])

    report = {"raw_rows": total, "distinct_rows": distinct, "duplicates_removed": total - distinct}
    report.update(row_counts({name: read_table(spark, out_root, name)
                              for name in (RECIPIENTS, CONTRIBUTORS, EVENTS, CONTRIBUTIONS)}))
    return report


def clean_filing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated raw rows with casts, totals and fiscal year."""
    return C.clean_filing_rows(read_raw(spark, root))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Run the star-schema job; returns one row per written table with its row count."""
    out = scratch_folder(spark, "star")
    try:
        report = build_star_schema_tables(read_raw(spark, root), out)
    finally:
        remove_staged(spark, out)
    rows = [(name, report[name]) for name in (RECIPIENTS, CONTRIBUTORS, EVENTS, CONTRIBUTIONS)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_recipients_dim(spark: SparkSession, root: str) -> DataFrame:
    return ST.recipients(clean_filing_rows(spark, root))


def build_contributors_dim(spark: SparkSession, root: str) -> DataFrame:
    return ST.contributors(ST.with_keys(clean_filing_rows(spark, root)))


def build_events_dim(spark: SparkSession, root: str) -> DataFrame:
    return ST.electoral_events(ST.with_keys(clean_filing_rows(spark, root)))


def build_contributions_fact(spark: SparkSession, root: str) -> DataFrame:
    # staged first, since the ids depend on the rows' places
    keyed, _ = stage(ST.with_keys(clean_filing_rows(spark, root)), "clean_filing_rows")
    return ST.contributions(keyed, run_timestamp())


def contributions_by_date_and_recipient(spark: SparkSession, root: str, out_path: str | None = None,
                                        files: int | None = None) -> DataFrame:
    """Write the contributions again so that filters on the date or on the recipient skip files.

    They go to ``out_path``, a new folder under the checkpoint folder when not given.
    Returns the range of dates and recipients in each file, which shows what a filter reads.
    """
    keys = ["contribution_received_date", "recipient_id"]
    out_path = out_path or scratch_folder(spark, "contributions-by-date-and-recipient")
    write_table(laid_out_by_all(read_table(spark, root, CONTRIBUTIONS), keys, "contribution_id", files), out_path)
    return file_ranges(spark.read.parquet(out_path), keys)
