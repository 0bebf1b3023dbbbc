"""File layout for tables that are filtered by any of several columns.

Rows ordered by one column let readers skip files only for filters on that column.
Here each column is cut into ranges, and the bits of the range numbers are
interleaved (a Z-order curve), so a file covers a small part of every column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2**RANGE_BITS - 1 ranges; their lower ends are all that the driver sees.
RANGE_BITS = 6


def range_number(df: DataFrame, key: str, bits: int = RANGE_BITS) -> Column:
    """The range of ``key`` that a row falls into, from 1; 0 for NULL.

    The ranges hold about equally many different values, as Spark's own range partitioning
    cuts them, so a value with very many rows doesn't take the place of others.
    """
    ranges = df.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(2**bits - 1, key)
    lows = [r.low for r in ranges.groupBy(F.spark_partition_id()).agg(F.min(key).alias("low")).collect()]
    if not lows:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, lows)), lambda low: low <= F.col(key)))


def curve_position(df: DataFrame, keys: Sequence[str], bits: int = RANGE_BITS) -> Column:
    """Where a row lies on the Z-order curve through the ranges of ``keys``."""
    numbers = [range_number(df, key, bits) for key in keys]
    placed = [F.shiftleft(F.shiftright(number, b).bitwiseAND(1).cast("bigint"), b * len(keys) + i)
              for b in range(bits) for i, number in enumerate(numbers)]
    return reduce(Column.bitwiseOR, placed)


def laid_out_by_all(df: DataFrame, keys: Sequence[str], tiebreak: str, files: int | None = None) -> DataFrame:
    """Order rows so that a filter on any one of ``keys`` skips most files.

    ``tiebreak`` is a unique column that splits places with very many rows over files.
    ``files`` sets the number of partitions; by default Spark chooses it. ``df`` is read
    once for each key, for that column alone, so it should be a written table.
    """
    place = "_place"
    while place in df.columns:
        place += "_"
    placed = df.withColumn(place, curve_position(df, keys))
    parts = [files] if files else []
    return placed.repartitionByRange(*parts, place, tiebreak).sortWithinPartitions(place, tiebreak).drop(place)


def file_ranges(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each file behind ``table``, and the lowest and highest value of each key in it."""
    return table.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[f(key).alias(f"{name}_{key}") for key in keys for name, f in (("lowest", F.min), ("highest", F.max))])
