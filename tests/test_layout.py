"""Files of a table that is filtered by any of two columns. The gifts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from giftledger.plans.star import contributions_by_date_and_recipient
from giftledger.sources.layout import file_ranges, laid_out_by_all
from giftledger.sources.tables import laid_out


def files_read(spark, path: str, key: str) -> float:
    """Files whose range of ``key`` holds a value, on average over all values."""
    table = spark.read.parquet(path)
    ranges = [(r[f"lowest_{key}"], r[f"highest_{key}"]) for r in file_ranges(table, [key]).collect()]
    values = [r[0] for r in table.select(key).where(F.col(key).isNotNull()).distinct().collect()]
    return sum(lo is not None and lo <= v <= hi for v in values for lo, hi in ranges) / len(values)


def test_filters_on_either_key_skip_files(spark, tmp_path):
    rng = random.Random(3)
    # a third of the gifts go to one recipient
    rows = [(i, f"2025-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", 7 if i % 3 == 0 else rng.randrange(400))
            for i in range(20_000)] + [(20_000, None, 1), (20_001, "2025-01-01", None)]
    gifts = spark.createDataFrame(rows, "id long, day string, recipient int").withColumn("day", F.to_date("day"))
    both, one = str(tmp_path / "both"), str(tmp_path / "one")
    laid_out_by_all(gifts, ["day", "recipient"], "id", files=64).write.parquet(both)
    gifts.repartitionByRange(64, "day", "id").write.parquet(one)
    assert spark.read.parquet(both).exceptAll(gifts).isEmpty() and spark.read.parquet(both).count() == len(rows)
    sizes = [r.row_count for r in file_ranges(spark.read.parquet(both), ["day"]).collect()]
    assert len(sizes) > 50 and max(sizes) < 3 * len(rows) / 64
    assert files_read(spark, one, "recipient") > 40
    assert files_read(spark, both, "recipient") < 20 and files_read(spark, both, "day") < 20


def test_empty_table(spark):
    gifts = spark.createDataFrame([], "id long, day date, _place int")
    assert laid_out_by_all(gifts, ["day", "_place"], "id").columns == laid_out(gifts, ["day"]).columns


def test_contributions_keep_all_rows(spark, sf001):
    ranges = contributions_by_date_and_recipient(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/silver_contributions.parquet").count()
    assert ranges.agg(F.sum("row_count")).first()[0] == rows
