"""Properties: repair undoes made-up damage; results do not depend on row order
or partitioning; facts are raw rows minus exact copies; keys are unique."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from giftledger.functions.text import repair_mojibake
from giftledger.operators import clean as C
from giftledger.operators import star as ST
from giftledger.plans.common import read_raw
from giftledger.schemas import SOURCE_COLUMNS
from tests.conftest import data_root

# Letters whose UTF-8 lead byte is 0xC3 (so damage shows an Ã), except Â and Ã themselves,
# which the repair treats specially, plus plain ASCII.
ALPHABET = (
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 -'"
    + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xC2, 0xC3))
)


def garble(text: str, times: int) -> str:
    """Made-up damage: UTF-8 bytes read back as Latin-1, ``times`` times."""
    for _ in range(times):
        text = text.encode("utf-8").decode("latin-1")
    return text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=12), min_size=1, max_size=40))
def test_repair_undoes_one_or_two_rounds_of_damage(spark, words):
    rows = [(w, garble(w, k)) for w in words for k in (0, 1, 2)]
    df = spark.createDataFrame(rows, "original string, damaged string")
    got = df.select("original", repair_mojibake("damaged").alias("r")).collect()
    assert all(r.r == r.original.strip(" ") for r in got)


def _sorted_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=str)


def test_clean_rows_do_not_depend_on_order_or_partitioning(spark):
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    cols = [*SOURCE_COLUMNS, "_source_file", "total_amount", "fiscal_year"]
    a = C.clean_filing_rows(raw)
    b = C.clean_filing_rows(shuffled)
    assert _sorted_rows(a, cols) == _sorted_rows(b, cols)
    keyed_a, keyed_b = ST.with_keys(a), ST.with_keys(b)
    assert _sorted_rows(ST.contributors(keyed_a), ST.contributors(keyed_a).columns) == _sorted_rows(
        ST.contributors(keyed_b), ST.contributors(keyed_b).columns)


def test_facts_are_raw_minus_copies_and_keys_unique(spark):
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    clean = ST.with_keys(C.clean_filing_rows(raw))
    assert clean.count() == raw.select(*SOURCE_COLUMNS).distinct().count()
    dims = {"contributor_key": ST.contributors(clean), "electoral_event_key": ST.electoral_events(clean),
            "recipient_id": ST.recipients(clean)}
    for key, dim in dims.items():
        assert dim.count() == dim.select(key).distinct().count()
    fact = ST.contributions(clean)
    assert fact.select("contribution_id").distinct().count() == fact.count()


def test_approximate_median_rank_bound(spark):
    """The yearly median is one of the values, and its rank is within n/10000 of ceil(n/2)."""
    import math

    from giftledger.operators.summaries import by_year

    n_rows = 200_000
    # made-up gifts: skewed, repeated amounts, some NULL monetary amounts, two years
    fact = spark.range(n_rows).select(
        (F.col("id") % 2 + 2025).cast("int").alias("fiscal_year"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(
            ((F.col("id") * 7919) % 100_003 / 100 * (F.col("id") % 5 + 1))).cast("decimal(12,2)")
        .alias("monetary_amount"),
        F.lit(0).cast("decimal(12,2)").alias("non_monetary_amount"),
        F.lit(1).cast("decimal(13,2)").alias("total_amount"),
        (F.col("id") % 1000).cast("string").alias("contributor_key"),
        (F.col("id") % 50).cast("int").alias("recipient_id"),
    ).repartition(8)
    medians = {r.fiscal_year: r.median_contribution for r in by_year(fact).collect()}
    for year, median in medians.items():
        values = fact.where((F.col("fiscal_year") == year) & F.col("monetary_amount").isNotNull())
        n = values.count()
        below = values.where(F.col("monetary_amount") < median).count()
        at_or_below = values.where(F.col("monetary_amount") <= median).count()
        assert at_or_below > below, "the median is one of the values"
        target = math.ceil(n / 2)
        # some rank held by the median value lies within n/10000 of ceil(n/2)
        assert below + 1 - n / 10000 <= target <= at_or_below + n / 10000


def test_dedup_with_one_copy_group_holding_a_third_of_the_rows(spark, sf001):
    """Made-up skew: one raw row copied until its copies are a third of all rows."""
    raw = read_raw(spark, sf001)
    n = raw.count()
    one = raw.orderBy(*SOURCE_COLUMNS).limit(1)
    copies = (one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2))))
              .drop("_copy").withColumn("_source_file", F.lit("zz-late-copy.csv")))
    skewed = raw.unionByName(copies).repartition(8)
    base = C.drop_exact_duplicates(raw)
    got = C.drop_exact_duplicates(skewed)
    assert got.count() == base.count()
    cols = [*SOURCE_COLUMNS, "_source_file", "_ingested_at"]
    assert got.select(*cols).exceptAll(base.select(*cols)).count() == 0
