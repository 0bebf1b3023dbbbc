"""Regression tests: large refunds, final line feeds, missing lineage, and files that arrive late."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from giftledger.functions.standardize import parse_amount, parse_int_id
from giftledger.operators.clean import drop_exact_duplicates
from giftledger.operators.summaries import share_of_group
from giftledger.streaming import incremental
from giftledger.streaming.incremental import run_incremental_ingest, start_incremental_ingest


def test_share_that_refunds_make_too_large_is_null(spark):
    rows = spark.createDataFrame([(2025, "1000.00"), (2025, "-990.00"), (2026, "5.00")], "y int, m string")
    rows = rows.select("y", F.col("m").cast("decimal(13,2)").alias("m"))
    got = sorted(map(str, (r.pct for r in share_of_group(rows, "m", "y", "pct").collect())))
    assert got == ["100.00", "None", "None"]


def test_number_followed_by_a_line_feed_is_no_number(spark):
    row = spark.createDataFrame([("5\n", "5")], "a string, b string").select(
        parse_amount("a"), parse_int_id("a"), parse_int_id("b")).first()
    assert row[0] is None and row[1] is None and row[2] == 5


def test_rows_without_lineage_stay(spark):
    rows = spark.createDataFrame([("a", None, None), ("b", "f", None), ("b", "e", None)],
                                 "x string, _source_file string, _ingested_at timestamp")
    assert {(r.x, r._source_file) for r in drop_exact_duplicates(rows, ["x"]).collect()} == {("a", None), ("b", "e")}


def test_old_files_and_sub_folders_are_ingested(spark, tmp_path):
    landing, target, log = (str(tmp_path / x) for x in ("landing", "raw", "log"))
    os.makedirs(f"{landing}/late")

    def arrive(name: str, days_old: int) -> int:
        path = f"{landing}/{name}"
        with open(path, "w", encoding="latin-1") as f:
            f.write("a,b\n1,2\n")
        stamp = os.path.getmtime(path) - days_old * 86_400
        os.utime(path, (stamp, stamp))
        start_incremental_ingest(spark, landing, target, log, columns=["a", "b"]).awaitTermination()
        return spark.read.parquet(target).count()

    assert [arrive("new.csv", 0), arrive("old.csv", 30), arrive("late/old.csv", 60)] == [1, 2, 3]


def test_local_logs_are_written_quickly_and_go_on_from_earlier_ones(spark, tmp_path, monkeypatch):
    landing, target, log = (str(tmp_path / x) for x in ("landing", "raw", "log"))
    os.makedirs(landing)
    writers = []

    def start(*args):
        writers.append(spark.conf.get("spark.sql.streaming.checkpointFileManagerClass", None))
        return start_incremental_ingest(*args)

    def arrive(*names: str) -> None:
        for name in names:
            with open(f"{landing}/{name}.csv", "w", encoding="latin-1") as f:
                f.write(f"a,b\n{name},2\n")

    monkeypatch.setattr(incremental, "start_incremental_ingest", start)
    arrive("x", "y")
    start_incremental_ingest(spark, landing, target, log, ["a", "b"], max_files_per_trigger=1).awaitTermination()
    arrive("z", "w")
    run_incremental_ingest(spark, landing, target, log, ["a", "b"], max_files_per_trigger=1)
    arrive("v")
    start_incremental_ingest(spark, landing, target, log, ["a", "b"], max_files_per_trigger=1).awaitTermination()
    assert sorted(r.a for r in spark.read.parquet(target).collect()) == ["v", "w", "x", "y", "z"]
    assert [w and w.rsplit(".", 1)[-1] for w in writers] == ["FileSystemBasedCheckpointFileManager"]
    assert spark.conf.get("spark.sql.streaming.checkpointFileManagerClass", None) is None
    assert sorted(n for n in os.listdir(f"{log}/commits") if n.startswith(".")) == [f".{i}.crc" for i in range(5)]
