"""The shared quality log across the name clean-up, summary and compliance stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators.quality import ChecksFailed
from giftledger.plans.common import CONTRIBUTORS, QUALITY_LOG, log, read_star
from giftledger.plans.compliance import COMPLIANCE_CHECKS_SQL, run_compliance_stage
from giftledger.plans.gold import SUMMARY_CHECKS_SQL, run_gold_stage
from giftledger.plans.names import run_name_stage
from giftledger.sources.tables import read_log, read_table, scratch_folder, table_path


def run_logged_stages(spark: SparkSession, root: str, out_root: str) -> str:
    """Run the three checked stages on the star tables under ``root``, each
    appending its check rows to one log under ``out_root``; a failing stage
    is reported and the next one still runs. Returns the log path."""
    log_path = table_path(out_root, QUALITY_LOG)
    star = read_star(spark, root)
    stages = (
        ("contributor_names", lambda: run_name_stage(
            read_table(spark, root, CONTRIBUTORS), table_path(out_root, CONTRIBUTORS), log_path)),
        ("summaries", lambda: run_gold_stage(star, out_root, log_path)),
        ("compliance", lambda: run_compliance_stage(star, out_root, log_path)),
    )
    for name, run in stages:
        try:
            run()
        except ChecksFailed as failure:
            log.warning("stage %s failed after logging: %s", name, failure)
    return log_path


# Column order in which the shared log is reported.
LOG_REPORT_COLUMNS = ("phase", "check_name", "status", "detail", "checked_at", "run_start")


def quality_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The log after one run of every checked stage, starting from an empty log."""
    out = scratch_folder(spark, "quality")
    log_rows = read_log(spark, run_logged_stages(spark, root, out))
    extra = [c for c in log_rows.columns if c not in LOG_REPORT_COLUMNS]
    return log_rows.select(*LOG_REPORT_COLUMNS, *extra)


# DuckDB reference SQL: phase, check name and status of every logged check.
QUALITY_LOG_SQL = f"""
SELECT 'dq_silver_contributors' AS phase, check_name, 'PASS' AS status
FROM (VALUES ('name_normalization'), ('postal_code_standardization'), ('row_count_integrity')) t(check_name)
UNION ALL SELECT phase, check_name, status FROM ({SUMMARY_CHECKS_SQL})
UNION ALL SELECT phase, check_name, status FROM ({COMPLIANCE_CHECKS_SQL})
"""
