"""The star schema kept current as raw filing rows are loaded.

A file stream takes new raw rows. Records that came before, in this load or an earlier one, are
recognised by a digest of their 27 source columns and dropped; the others are cleaned and
appended to the contributions, with ids that never change. Each dimension keeps the smallest row of every
key and batch, and its table holds the smallest of those. Earlier loads are never read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import clean as C
from giftledger.operators import star as ST
from giftledger.plans.common import CONTRIBUTIONS, CONTRIBUTORS, EVENTS, RECIPIENTS, log, run_timestamp
from giftledger.schemas import CONTRIBUTION_COLUMNS, SOURCE_COLUMNS
from giftledger.sources.tables import COMPACT, broadcast_if_small, remove_staged, stage, table_path, write_table, written_at
from giftledger.streaming.batches import MERGE_EVERY, BatchTable, take_new_files

# Up to so many records are looked for among others by broadcast (about 60 bytes each).
BROADCAST_RECORDS = 500_000

#: Each dimension with its key, the columns that decide which row is the smallest, and its builder.
DIMENSIONS = {
    RECIPIENTS: (["recipient_id"], ST.RECIPIENT_ORDER, ST.recipients),
    CONTRIBUTORS: (["contributor_key"], ST.CONTRIBUTOR_ORDER, ST.contributors),
    EVENTS: (["electoral_event_key"], ST.EVENT_ORDER, ST.electoral_events),
}


def record_digest(columns=SOURCE_COLUMNS) -> Column:
    """SHA-256 of a record; NULL, empty text and moved column borders all make a difference."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def new_records(batch: DataFrame, old: DataFrame | None) -> DataFrame:
    """Each record of ``batch`` once, with its digest ``_record``, unless ``old`` holds that digest.

    Only digests are shuffled to find the records that come again. All other rows stay in the
    tasks that read them, as long as no more than ``BROADCAST_RECORDS`` records come again.
    """
    rows = batch.withColumn("_record", record_digest())
    again = rows.groupBy("_record").agg(F.count(F.lit(1)).alias("copies"))
    if old is None:
        again = again.withColumn("seen", F.lit(False))
    else:
        if batch.limit(BROADCAST_RECORDS + 1).count() <= BROADCAST_RECORDS:
            old = old.join(F.broadcast(rows.select("_record")), "_record", "left_semi")
        again = again.join(old.withColumn("seen", F.lit(True)), "_record", "left").withColumn("seen", F.col("seen").isNotNull())
    again, _ = stage(again.where("seen or copies > 1").select("_record", "seen"), "repeated_records")
    copies = again.where("not seen").select("_record")
    copied, _ = stage(rows.join(broadcast_if_small(copies, BROADCAST_RECORDS), "_record", "left_semi").drop("_record"), "copied_rows")
    single = rows.join(broadcast_if_small(again.select("_record"), BROADCAST_RECORDS), "_record", "left_anti")
    return single.unionByName(C.drop_exact_duplicates(copied).withColumn("_record", record_digest()))


def update_star(spark: SparkSession, source: str, state: str, out_root: str, run_ts: _dt.datetime | None = None,
                max_files_per_batch: int | None = None, merge_every: int = MERGE_EVERY) -> None:
    """Take new raw rows from ``source`` and bring the four star tables under ``out_root`` up to date.

    The contributions grow by one folder per batch; the dimensions are written anew.
    A row of a batch that ran twice after a stop keeps the id it got first.
    """
    ts = run_ts or run_timestamp()
    records = BatchTable(spark, f"{state}/records", merge_every=merge_every)
    dimensions = {name: BatchTable(spark, f"{state}/{name}", lambda df, k=keys, o=order: ST.smallest_row(df, k, o), merge_every)
                  for name, (keys, order, _) in DIMENSIONS.items()}
    contributions = table_path(out_root, CONTRIBUTIONS)

    def keep(batch: DataFrame, number: int) -> None:
        rows = new_records(batch, records.until(number - 1))
        clean, clean_at = stage(C.clean_rows(rows, keep=["_record"]), "new_rows", **COMPACT)
        keyed = ST.with_keys(clean)  # a key is longer than what it is made from, so it isn't staged
        target = f"{contributions}/batch={number}"
        if written_at(spark, target) is None:
            first_id = 0
            if number:
                earlier = spark.read.parquet(contributions).where(F.col("batch") < number)
                first_id = (earlier.agg(F.max("contribution_id")).first()[0] or -1) + 1
            rows = ST.contributions(keyed, ts).withColumn("contribution_id", F.col("contribution_id") + first_id)
            rows.write.options(**COMPACT).mode("overwrite").parquet(target)
        for name, (keys, order, _) in DIMENSIONS.items():
            dimensions[name].put(ST.smallest_row(keyed, keys, order), number)
        records.put(clean.select("_record"), number)
        remove_staged(spark, clean_at)

    take_new_files(spark, source, f"{state}/_checkpoint", keep, max_files_per_batch)
    last = records.last()
    for name, (_, _, build) in DIMENSIONS.items():
        write_table(build(dimensions[name].until(last)), table_path(out_root, name), **COMPACT)
    log.info("star schema in %s holds raw rows up to batch %s", out_root, last)


def read_contributions(spark: SparkSession, out_root: str) -> DataFrame:
    """The contributions that ``update_star`` keeps."""
    return spark.read.parquet(table_path(out_root, CONTRIBUTIONS)).select(*CONTRIBUTION_COLUMNS)
