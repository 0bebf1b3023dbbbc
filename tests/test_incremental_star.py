"""The star schema from batches of raw rows against a full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from giftledger.plans import star as P
from giftledger.plans.common import CONTRIBUTORS, EVENTS, RECIPIENTS, read_raw
from giftledger.schemas import CONTRIBUTION_COLUMNS, SOURCE_COLUMNS
from giftledger.sources.tables import read_table, scratch_folder
from giftledger.streaming import star as S

FREE = {"contribution_id", "_source_file", "_ingested_at", "_transformed_at"}
FACTS = [c for c in CONTRIBUTION_COLUMNS if c not in FREE]


def rows(df):
    return sorted(map(str, df.collect()))


def test_batches_give_the_tables_of_a_full_build(spark, sf001, monkeypatch):
    base = scratch_folder(spark, "raw-arrivals")
    raw = read_raw(spark, sf001)
    cut = F.pmod(F.xxhash64("_source_file", "recipient", "monetary_amount"), F.lit(4))

    def run():
        S.update_star(spark, f"{base}/in", f"{base}/state", f"{base}/out", max_files_per_batch=1, merge_every=2)

    raw.where(cut == 0).write.mode("append").parquet(f"{base}/in")
    run()
    first = dict(S.read_contributions(spark, f"{base}/out").groupBy("contribution_id").count().collect())
    raw.where(cut == 1).repartition(2).write.mode("append").parquet(f"{base}/in")
    raw.where(cut == 0).limit(200).write.mode("append").parquet(f"{base}/in")  # records that come again

    put, calls = S.BatchTable.put, []

    def stop_once(table, df, number):
        calls.append(number)
        if len(calls) == 2:
            raise RuntimeError("stopped")  # after the contributions were written
        put(table, df, number)

    monkeypatch.setattr(S.BatchTable, "put", stop_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    raw.where(cut > 1).write.mode("append").parquet(f"{base}/in")
    run()

    got = S.read_contributions(spark, f"{base}/out")
    assert rows(got.select(FACTS)) == rows(P.build_contributions_fact(spark, sf001).select(FACTS))
    ids = dict(got.groupBy("contribution_id").count().collect())
    assert set(ids.values()) == {1} and set(first) <= set(ids)
    for name, build in ((RECIPIENTS, P.build_recipients_dim), (CONTRIBUTORS, P.build_contributors_dim), (EVENTS, P.build_events_dim)):
        assert rows(read_table(spark, f"{base}/out", name)) == rows(build(spark, sf001))


def test_only_records_that_come_again_are_moved(spark, sf001, monkeypatch):
    raw = read_raw(spark, sf001).select(*SOURCE_COLUMNS, "_source_file", "_ingested_at")
    old = raw.limit(300).select(S.record_digest().alias("_record")).distinct().localCheckpoint()
    grouped, drop = [], S.C.drop_exact_duplicates
    monkeypatch.setattr(S.C, "drop_exact_duplicates", lambda df: grouped.append(df) or drop(df))
    for bound in (S.BROADCAST_RECORDS, 0):
        monkeypatch.setattr(S, "BROADCAST_RECORDS", bound)
        for known in (None, old):
            got = S.new_records(raw, known)
            expected = drop(raw).withColumn("_record", S.record_digest())
            if known is not None:
                expected = expected.join(known, "_record", "left_anti").select(got.columns)
            assert rows(got) == rows(expected.select(got.columns))
    copies = raw.groupBy(*SOURCE_COLUMNS).count().where("count > 1").agg(F.sum("count")).first()[0]
    assert grouped[0].count() == copies < raw.count() / 10
