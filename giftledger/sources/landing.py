"""Landing CSV files → raw table.

The landing files are UTF-8 with a BOM, but the raw load reads them as
ISO-8859-1 (each byte one character) so that no input can fail to decode;
the text repair downstream undoes the resulting mojibake. Every field is
read as a string with a fixed schema; nothing is inferred.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.functions.standardize import parse_date
from giftledger.sources.tables import write_table

RAW_ENCODING = "ISO-8859-1"

# Options shared by every reader and writer of landing CSV text: comma
# separated, double-quote quoting with doubled inner quotes, one record per line.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}

_SEPARATORS = re.compile(r"[ ,;{}()=/\t\n]+")


def clean_col_name(name: str) -> str:
    """Normalise one CSV header to a column name.

    Re-read the Latin-1 text as UTF-8 dropping invalid bytes, drop non-ASCII
    characters (so the BOM), trim, turn each run of spaces or ``,;{}()=/``,
    tab or newline into ``_``, each ``-`` into ``_``, strip outer ``_``, and
    lower-case.
    """
    text = name.encode("latin-1", errors="ignore").decode("utf-8", errors="ignore")
    text = text.encode("ascii", errors="ignore").decode("ascii").strip()
    text = _SEPARATORS.sub("_", text).replace("-", "_")
    return text.strip("_").lower()


def normalize_headers(headers) -> list:
    """Normalised names of ``headers``; two headers giving one name is an error."""
    names = [clean_col_name(h) for h in headers]
    seen = {}
    for raw, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def read_headers(spark: SparkSession, path: str, encoding: str = RAW_ENCODING) -> list:
    """The raw header fields of one CSV file (its first line)."""
    first = (spark.read.options(**CSV_OPTIONS).option("encoding", encoding)
             .option("header", "false").csv(path).first())
    if first is None:
        raise ValueError(f"{path} has no header line")
    return [v if v is not None else "" for v in first]


def read_raw_csv(spark: SparkSession, paths, columns, encoding: str = RAW_ENCODING,
                 headers=None) -> DataFrame:
    """Read landing files as one all-string table with the given column names.

    With ``headers`` (the raw header fields), Spark checks the header line of
    every file against them while reading and fails on a file whose header
    differs; without, the header line is skipped and columns are positional.
    A short record gets NULL for its missing trailing fields; an empty field
    is NULL. Records that repeat stay.
    """
    names = list(headers) if headers is not None else list(columns)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false" if headers is not None else "true")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df.toDF(*columns) if headers is not None else df


def add_lineage(df: DataFrame, ingested_at: _dt.datetime) -> DataFrame:
    """``_source_file`` from the scan's file metadata; one ``_ingested_at`` per run."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
    )


def load_landing_files(spark: SparkSession, paths, encoding: str = RAW_ENCODING,
                       ingested_at: _dt.datetime | None = None) -> DataFrame:
    """All landing files as the raw table (lazy): normalised names plus lineage."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = read_headers(spark, sorted(paths)[0], encoding)
    names = normalize_headers(headers)
    ts = ingested_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return add_lineage(read_raw_csv(spark, paths, names, encoding, headers=headers), ts)


def ingest_landing(spark: SparkSession, paths, target_path: str,
                   encoding: str = RAW_ENCODING) -> dict:
    """Replace the raw table at ``target_path`` with every landing file's records."""
    raw = load_landing_files(spark, paths, encoding)
    write_table(raw, target_path)
    written = spark.read.parquet(target_path)
    report = {"rows": written.count(), "columns": len(written.columns)}
    return report


# The stored raw table keeps each fiscal year in a folder of its own.
YEAR_FOLDER = "filing_year"


def filing_year() -> Column:
    """Year of a raw record's fiscal/election date; NULL if the date is missing or invalid."""
    return F.year(parse_date("fiscal_election_date"))


def write_raw_by_year(raw: DataFrame, target_path: str) -> None:
    """Write the raw table with one folder per fiscal year, so that a year can be exchanged alone."""
    write_table(raw.withColumn(YEAR_FOLDER, filing_year()), target_path, partition_by=[YEAR_FOLDER])


def replace_fiscal_year(delivery: DataFrame, target_path: str, year: int) -> None:
    """Exchange the stored records of ``year`` for those of ``delivery``.

    Only that year's folder is written; delivered records of other years are not taken. A
    delivery without any record of the year leaves the year empty.
    """
    delivery.where(filing_year() == year).write.mode("overwrite").parquet(f"{target_path}/{YEAR_FOLDER}={year}")
