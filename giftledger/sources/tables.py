"""Reading and writing stage tables as Parquet under a root folder.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files; Spark reads both). Writes replace data and schema; the quality log
is appended. Intermediate results that several outputs reuse are written once
as a staging table in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back, which cuts lineage and survives the
loss of executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Write options for tables with many hexadecimal keys, which this compression halves.
COMPACT = {"compression": "zstd"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan a stage table; ``columns`` prunes the read schema."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def require_columns(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Fail early, on the driver, when a stage input lacks a declared column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {', '.join(missing)}")
    return df


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an append-only table whose writers may have added columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def laid_out(df: DataFrame, keys, bounded: bool = False, tiebreak=None) -> DataFrame:
    """Order rows by ``keys`` so readers can skip files and row groups.

    A table that grows with the data is range-partitioned (parallel, sampled
    boundaries) on ``keys`` plus ``tiebreak``, a unique column: a key value
    holding a large share of the rows (one busy date, one fiscal year) is then
    split over several partitions instead of landing in one task. A table of
    bounded size (a summary, a small dimension) is written as one sorted file:
    one small shuffle, no sampling job.
    """
    if not keys:
        return df
    order = [*keys, *([tiebreak] if tiebreak else [])]
    if bounded:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(df: DataFrame, path: str, layout=None, partition_by=None,
                bounded: bool = False, tiebreak=None, **options) -> None:
    """Replace the table at ``path`` (data and schema); ``options`` are those of Spark's writer."""
    w = laid_out(df, layout, bounded, tiebreak).write.options(**options).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_tables(items, max_parallel: int = 4) -> None:
    """Write several independent tables, submitting up to ``max_parallel``
    Spark jobs at once so small jobs overlap instead of queueing.

    ``items`` holds ``(df, path, options)`` with ``options`` as for
    ``write_table``. The first failure is raised after all writes finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if max_parallel <= 1 or len(items) <= 1:
        for df, path, options in items:
            write_table(df, path, **options)
        return
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(write_table, df, path, **options) for df, path, options in items]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e


def append_table(df: DataFrame, path: str) -> None:
    """Append by column name; new columns are allowed (read with ``read_log``)."""
    df.write.mode("append").parquet(path)


def row_counts(tables: dict) -> dict:
    """Row counts of several tables (name → DataFrame) in one Spark job."""
    from functools import reduce

    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in tables.items()]
    if not parts:
        return {}
    return {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


# Folders that this process named; nothing else is ever removed.
_SCRATCH_FOLDERS: set[str] = set()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/giftledger/{label}-{uuid.uuid4().hex[:12]}"
    _SCRATCH_FOLDERS.add(path)
    return path


def stage(df: DataFrame, label: str, **options):
    """Write ``df`` as a new staging table with the writer's ``options``; returns (scan of it, its path)."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.options(**options).mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_folder`` named in this run (and nothing else)."""
    if path not in _SCRATCH_FOLDERS:
        raise ValueError(f"{path} is not a scratch folder of this run")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def written_at(spark: SparkSession, path: str) -> int | None:
    """When the table at ``path`` was last written whole (milliseconds); None if there is none."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


_SIZE_CHECKS: dict = {}


def _input_version(df: DataFrame, max_files: int = 100):
    """Files behind ``df`` with their times of writing; None without files or with very many."""
    files = df.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in files]
    return frozenset((f, p.getFileSystem(conf).getFileStatus(p).getModificationTime()) for f, p in zip(files, paths))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join (adaptive execution
    may still pick a broadcast from real sizes at run time). A check is
    remembered for the same plan over the same input files as long as they are
    not written again, so a run that joins one dimension many times counts it once.
    """
    key = _input_version(df)
    key = key and (df.semanticHash(), key, max_rows)
    small = _SIZE_CHECKS.get(key) if key else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key:
            if len(_SIZE_CHECKS) > 1024:
                _SIZE_CHECKS.clear()
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df
