"""Tables that grow by numbered batches of a stream.

A batch that was stopped half-way runs again with the same input and number, and writes the same
folder, so nothing is lost or counted twice. Every ``merge_every`` batches are merged into one
table, so that readers open few folders and rows however long the history is. Merged batches are not
read any more and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.sources.tables import COMPACT

MERGE_EVERY = 50


@dataclass
class BatchTable:
    """Rows of all batches under ``path``; ``merge`` reduces the rows of several batches."""

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    merge_every: int = MERGE_EVERY

    def put(self, rows: DataFrame, number: int) -> None:
        """Write the rows of batch ``number``."""
        rows.write.options(**COMPACT).mode("overwrite").parquet(f"{self.path}/batches/batch={number}")
        if (number + 1) % self.merge_every == 0:
            merged = self.merge(self._until(number, number - self.merge_every))
            merged.write.options(**COMPACT).mode("overwrite").parquet(f"{self.path}/merged/upto={number}")

    def until(self, number: int) -> DataFrame | None:
        """Rows of all batches up to ``number``; None if there can't be any."""
        return None if number < 0 else self._until(number, (number + 1) // self.merge_every * self.merge_every - 1)

    def last(self) -> int:
        """The highest batch number."""
        return self.spark.read.parquet(f"{self.path}/batches").agg(F.max("batch")).first()[0]

    def _until(self, number: int, merged: int) -> DataFrame:
        parts = []
        if merged >= 0:
            parts.append(self.spark.read.parquet(f"{self.path}/merged/upto={merged}"))
        if merged < number:
            batches = self.spark.read.parquet(f"{self.path}/batches")
            parts.append(batches.where((F.col("batch") > merged) & (F.col("batch") <= number)).drop("batch"))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def take_new_files(spark: SparkSession, source: str, checkpoint: str, keep: Callable[[DataFrame, int], None],
                   max_files_per_batch: int | None = None) -> None:
    """Pass all Parquet files in ``source`` that no earlier run took to ``keep``, with their batch's number."""
    reader = (spark.readStream.schema(spark.read.parquet(source).schema)
              .option("maxFileAge", "36500d").option("recursiveFileLookup", "true"))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    query = (reader.parquet(source).writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
