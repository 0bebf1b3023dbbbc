"""The whole run: stages in order, stop at the first failed stage, checks logged first."""

from __future__ import annotations

from pyspark.sql import functions as F

from giftledger.plans.common import read_raw
from giftledger.plans.pipeline import run_pipeline
from giftledger.sources.tables import read_log, read_table, scratch_folder, table_path


def test_pipeline_can_log_failed_checks_and_go_on(spark, sf001):
    out = scratch_folder(spark, "test-pipeline-warn")
    result = run_pipeline(spark, out, raw=read_raw(spark, sf001), stop_on_failed_checks=False)
    status = {stage: s for stage, s, _, _ in result.stages}
    assert status["summaries"] == "PASS" and status["compliance"] == "PASS"
    log = read_log(spark, table_path(out, "data_quality_log"))
    assert log.where(F.col("status") == "FAIL").count() >= 1
    assert log.where(F.col("phase") == "phase_4").count() == 5
    assert read_table(spark, out, "compliance_flags").count() > 0


def test_missing_landing_file_fails_the_first_stage(spark):
    out = scratch_folder(spark, "test-pipeline-missing")
    result = run_pipeline(spark, out, landing_paths=[f"{out}/none.csv"])
    assert [(stage, status, n) for stage, status, n, _ in result.stages] == [
        ("ingest", "FAIL", None), *[(s, "SKIPPED", None) for s in ("star_schema", "names", "summaries", "compliance")]]
    assert "none.csv" in result.error


def test_command_line_star_and_dashboard(spark, sf0001, capsys):
    from giftledger.__main__ import main

    out = scratch_folder(spark, "test-cli")
    assert main(["star", "--src", sf0001, "--out", f"{out}/star"]) == 0
    assert '"silver_contributions"' in capsys.readouterr().out
    assert main(["dashboard", "--src", f"{out}/star", "--out", f"{out}/dash", "--years", "2025"]) == 0
    assert read_table(spark, f"{out}/dash", "party_share").where(F.col("fiscal_year") != 2025).count() == 0
