"""Joins of rows of which one key holds a large share. The donors are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from giftledger.operators import enrich, skew
from giftledger.operators.skew import join_spreading_hot_keys


@pytest.fixture
def gifts(spark):
    """60,000 gifts: a third of one donor, a sixth without a donor, the others of 20,000 donors."""
    n = F.col("id")
    key = F.when(n % 3 == 0, "hot").when(n % 6 != 1, F.concat(F.lit("d"), (n % 20_011).cast("string")))
    return spark.range(0, 60_000, 1, 6).select(n.alias("contribution_id"), key.alias("contributor_key"))


@pytest.fixture
def donors(spark):
    known = spark.range(15_000).select(F.concat(F.lit("d"), F.col("id").cast("string")).alias("contributor_key"))
    return known.union(spark.createDataFrame([("hot",), (None,)], "contributor_key string")).withColumn(
        "contributor_name", F.concat(F.lit("name of "), F.coalesce("contributor_key", F.lit("nobody"))))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_result_is_that_of_a_plain_join(gifts, donors, how):
    got, plain = join_spreading_hot_keys(gifts, donors, "contributor_key", how), gifts.join(donors, "contributor_key", how)
    assert got.columns == plain.columns
    assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty() and not got.isEmpty()


def test_no_task_holds_the_hot_donor(spark, gifts, donors, monkeypatch):
    monkeypatch.setattr(enrich, "SMALL_DIMENSION_ROWS", 1_000)
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 10)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        joined = enrich.with_contributor_of_gifts(gifts, donors, ["contributor_name"])
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 60_000 and sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_empty_tables(spark, gifts, donors):
    assert join_spreading_hot_keys(gifts.where("false"), donors, "contributor_key").isEmpty()
    assert join_spreading_hot_keys(gifts, donors.where("false"), "contributor_key").count() == 60_000
