"""Split landing records by the year of their fiscal/election date.

Records with a valid date go to one CSV output per year (a partition folder
``year=YYYY``), written with the original headers and in the encoding the raw
load reads, so reading an output back gives the same rows. Records without a
valid date go, unchanged, to a separate rescue output. Together the two
outputs hold every record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions.standardize import parse_date
from giftledger.sources.landing import CSV_OPTIONS, RAW_ENCODING

DATE_COLUMN = "fiscal_election_date"

# Writer options that keep values byte-for-byte (the CSV writer trims by default).
_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_year(df: DataFrame, date_col: str = DATE_COLUMN) -> DataFrame:
    """Add ``year``: the year of the strictly parsed date, NULL when invalid."""
    return df.withColumn("year", F.year(parse_date(date_col)))


def dated_records(df: DataFrame, columns, date_col: str = DATE_COLUMN) -> DataFrame:
    """Records with a valid date: their fields unchanged plus ``year``."""
    return with_year(df.select(*columns), date_col).where(F.col("year").isNotNull())


def rescued_records(df: DataFrame, columns, date_col: str = DATE_COLUMN) -> DataFrame:
    """Records whose date is missing or invalid, fields unchanged."""
    return with_year(df.select(*columns), date_col).where(F.col("year").isNull()).drop("year")


def year_summary(df: DataFrame, date_col: str = DATE_COLUMN) -> DataFrame:
    """Records per year plus one row (year NULL) counting rescued records, 0 if none."""
    spark = df.sparkSession
    counts = with_year(df.select(date_col), date_col).groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"))
    rescued_zero = spark.range(1).select(F.lit(None).cast("int").alias("year"),
                                         F.lit(0).cast("bigint").alias("row_count"))
    return counts.unionByName(rescued_zero).groupBy("year").agg(
        F.sum("row_count").cast("bigint").alias("row_count"))


def _with_original_names(df: DataFrame, columns, headers) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in zip(columns, headers)])


def write_year_split(df: DataFrame, columns, headers, out_dir: str, rescue_dir: str,
                     encoding: str = RAW_ENCODING, date_col: str = DATE_COLUMN) -> None:
    """Write one CSV output per year and the rescued records to ``rescue_dir``."""
    dated = dated_records(df, columns, date_col)
    out = dated.select(*[F.col(c).alias(h) for c, h in zip(columns, headers)], "year")
    # no shuffle by year: a year can hold a third of all records, so every task
    # writes its own rows into the year folders
    (out.write.mode("errorifexists").options(**_WRITE_OPTIONS)
     .option("encoding", encoding).partitionBy("year").csv(out_dir))
    rescued = _with_original_names(rescued_records(df, columns, date_col), columns, headers)
    rescued.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("encoding", encoding).csv(rescue_dir)
