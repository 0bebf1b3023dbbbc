"""The whole job: landing files → raw table → star schema → donor-name
clean-up → summaries → compliance.

Stages run in order and the run stops at the first failed stage: one of its
quality checks failed (its check rows are logged first), or any other error
ended it. Every stage is also a function that runs alone on stored tables.
All outputs go under one root folder, one table per sub-folder, and the
quality log is shared by all stages.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from giftledger.config import DEFAULT_RULES, ComplianceRules
from giftledger.operators.gifts import cube_of, gift_parts
from giftledger.operators.quality import FAIL, PASS
from giftledger.plans.common import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    QUALITY_LOG,
    RAW_TABLE,
    Star,
    log,
    read_star,
    run_timestamp,
)
from giftledger.plans.compliance import run_compliance_stage
from giftledger.plans.gold import SUMMARY_TABLES, run_gold_stage
from giftledger.plans.names import run_name_stage
from giftledger.plans.star import build_star_schema_tables
from giftledger.sources.landing import ingest_landing
from giftledger.sources.tables import read_table, remove_staged, table_path, written_at
from giftledger.sources.tables import stage as stage_table

CLEAN_CONTRIBUTORS = "silver_contributors_clean"
SKIPPED = "SKIPPED"

#: The stages in order, each with its main table.
STAGE_TABLES = {
    "ingest": RAW_TABLE,
    "star_schema": CONTRIBUTIONS,
    "names": CLEAN_CONTRIBUTORS,
    "summaries": SUMMARY_TABLES["by_party"],
    "compliance": "compliance_flags",
}


@dataclass
class PipelineResult:
    #: (stage, status, rows of its main table if this run wrote it, detail)
    stages: list = field(default_factory=list)
    failed_stage: str | None = None
    error: str | None = None


def run_pipeline(spark: SparkSession, out_root: str, landing_paths=None, raw: DataFrame | None = None,
                 rules: ComplianceRules = DEFAULT_RULES,
                 run_ts: _dt.datetime | None = None,
                 stop_on_failed_checks: bool = True,
                 unicode_names: bool = False) -> PipelineResult:
    """Run every stage into ``out_root``; stop at the first failure.

    ``landing_paths`` are CSV files loaded into the raw table, which the star
    schema is built from. To start from a raw table that is already loaded, pass
    it as ``raw`` and no landing files. With ``stop_on_failed_checks`` false,
    failed quality checks are only logged and the run goes on; other errors always end it.
    ``unicode_names`` keeps letters of every script in the donor name clean-up
    instead of ASCII letters only.
    """
    raise_on = stop_on_failed_checks
    ts = run_ts or run_timestamp()
    log_path = table_path(out_root, QUALITY_LOG)
    result = PipelineResult()
    staged: list = []

    def stage(name: str, work: Callable[[], object]) -> None:
        if result.failed_stage:
            result.stages.append((name, SKIPPED, None, f"{result.failed_stage} failed"))
            return
        main = table_path(out_root, STAGE_TABLES[name])
        before = written_at(spark, main)
        status, detail = PASS, ""
        try:
            detail = str(work() or "")
        except Exception as e:
            status, detail = FAIL, f"{type(e).__name__}: {e}"[:2000]
            result.failed_stage, result.error = name, detail
            log.error("stage %s failed: %s", name, detail)
        rows = spark.read.parquet(main).count() if written_at(spark, main) not in (None, before) else None
        result.stages.append((name, status, rows, detail))

    def clean_star() -> Star:
        star = read_star(spark, out_root)
        star.contributors = read_table(spark, out_root, CLEAN_CONTRIBUTORS)
        return star

    def parts() -> DataFrame:
        # summed once for the summaries and the compliance stage
        if not staged:
            staged.extend(stage_table(gift_parts(read_star(spark, out_root).contributions), "gift_parts"))
        return staged[0]

    def names() -> None:
        run_name_stage(read_table(spark, out_root, CONTRIBUTORS), table_path(out_root, CLEAN_CONTRIBUTORS), log_path,
                       unicode_letters=unicode_names, raise_on_failure=raise_on)

    def summaries() -> None:
        run_gold_stage(clean_star(), out_root, log_path, ts, raise_on, parts())

    def compliance() -> None:
        star = clean_star()
        run_compliance_stage(star, out_root, log_path, ts, rules, raise_on,
                             cube=cube_of(parts(), star.events, star.recipients))

    if landing_paths or raw is None:
        stage("ingest", lambda: ingest_landing(spark, landing_paths or [], table_path(out_root, RAW_TABLE)))
    else:
        result.stages.append(("ingest", SKIPPED, None, "the raw table was given"))
    try:
        stage("star_schema", lambda: build_star_schema_tables(
            raw if raw is not None else read_table(spark, out_root, RAW_TABLE), out_root, ts))
        stage("names", names)
        stage("summaries", summaries)
        stage("compliance", compliance)
    finally:
        if staged:
            remove_staged(spark, staged[1])
    return result


def stage_report(spark: SparkSession, result: PipelineResult) -> DataFrame:
    return spark.createDataFrame(result.stages, "stage string, status string, row_count bigint, detail string")
