"""Incremental ingestion of landing files with Structured Streaming.

A file stream over the landing folder feeds a Parquet file sink. The
checkpoint records which files were taken and which batches were committed,
and the file sink commits each batch atomically through its metadata log, so:

* each file is appended exactly once, even across stops and restarts
  (including a stop in the middle of a run);
* a file seen before a restart is not read again; a new file is taken by the
  next run;
* earlier rows are never rewritten.

``run_incremental_ingest`` processes everything available, then stops
(``availableNow``), which suits a scheduled job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from giftledger.schemas import SOURCE_COLUMNS
from giftledger.sources.landing import CSV_OPTIONS, RAW_ENCODING

# How a stream writes its logs; the class is named as in Spark 4.1.
LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_logs(spark: SparkSession, checkpoint_path: str) -> Iterator[None]:
    """Streams that start meanwhile write their logs with fewer child processes.

    On a local disk Spark's usual writer starts several processes for each of the four logs of a
    micro-batch, which adds up over many small files. This one writes the same logs, with checksums
    and by renaming. Other file systems and a writer that the session names stay as they are.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file" or spark.conf.get(LOG_WRITER, None):
        yield
        return
    spark.conf.set(LOG_WRITER, LOCAL_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER)


def landing_stream(spark: SparkSession, landing_dir: str, columns=SOURCE_COLUMNS,
                   encoding: str = RAW_ENCODING, max_files_per_trigger: int | None = None,
                   ingested_at: _dt.datetime | None = None, headers=None) -> DataFrame:
    """Streaming read of the landing folder with the fixed all-string schema.

    With ``headers`` (the expected raw header fields), every arriving file's
    header line is checked against them and a file with another header fails
    the batch; without, columns are taken by position.
    """
    names = list(headers) if headers is not None else list(columns)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    reader = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false" if headers is not None else "true")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        # files may arrive in any order and in sub-folders; none is too old to be read
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    ts = ingested_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    stream = reader.csv(landing_dir)
    if headers is not None:
        stream = stream.toDF(*columns)
    return stream.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.lit(ts).cast("timestamp").alias("_ingested_at"),
    )


def start_incremental_ingest(spark: SparkSession, landing_dir: str, target_path: str,
                             checkpoint_path: str, columns=SOURCE_COLUMNS,
                             encoding: str = RAW_ENCODING,
                             max_files_per_trigger: int | None = None,
                             headers=None) -> StreamingQuery:
    """Start an ``availableNow`` run appending new landing files to the raw table."""
    stream = landing_stream(spark, landing_dir, columns, encoding, max_files_per_trigger,
                            headers=headers)
    return (
        stream.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_incremental_ingest(spark: SparkSession, landing_dir: str, target_path: str,
                           checkpoint_path: str, columns=SOURCE_COLUMNS,
                           encoding: str = RAW_ENCODING,
                           max_files_per_trigger: int | None = None,
                           headers=None) -> None:
    """Process every file available now, then return."""
    with quick_local_logs(spark, checkpoint_path):
        q = start_incremental_ingest(spark, landing_dir, target_path, checkpoint_path, columns,
                                     encoding, max_files_per_trigger, headers)
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
