"""Profiling of raw and star tables, returned as DataFrames.

Each profile is one or two aggregates over the table; per-column profiles
unpivot the columns first (an ``Expand``, no shuffle) so all columns are
profiled in the same pass instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.functions.standardize import looks_numeric
from giftledger.functions.util import is_blank


def string_columns(df: DataFrame) -> list:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def unpivot(df: DataFrame, columns, name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value)."""
    return df.select(*columns).unpivot([], list(columns), name, value)


def _stack(agg_row: DataFrame, columns, name: str, value: str) -> DataFrame:
    return agg_row.unpivot([], list(columns), name, value)


def table_shape(tables: dict) -> DataFrame:
    """Row and column counts per table (``tables``: name → DataFrame)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_values(df: DataFrame, columns) -> DataFrame:
    """Every distinct value (NULL included) per column, with the column's cardinality."""
    vals = unpivot(df, columns).distinct()
    card = vals.groupBy("column_name").agg(F.count(F.lit(1)).alias("cardinality"))
    return vals.join(F.broadcast(card), "column_name").select("column_name", "value", "cardinality")


def blank_counts(df: DataFrame, columns) -> DataFrame:
    """Rows per column that are NULL or blank after trimming spaces."""
    counts = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in columns])
    return _stack(counts, columns, "column_name", "blank_count")


def duplicate_stats(df: DataFrame, columns) -> DataFrame:
    """Total, distinct and surplus rows over ``columns`` (one grouping pass)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def count_distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value if it occurs."""
    return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def key_cardinality(df: DataFrame, id_col: str = "recipient_id", name_col: str = "recipient") -> DataFrame:
    return df.agg(
        count_distinct_with_null(id_col).alias("distinct_recipient_ids"),
        count_distinct_with_null(name_col).alias("distinct_recipient_names"),
    )


def lowest_values(df: DataFrame, columns, n: int = 20) -> DataFrame:
    """The ``n`` lowest distinct values per column, NULL lowest, by code point."""
    vals = unpivot(df, columns).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
    # filter right on row_number (a partial top-n before the shuffle), then cast
    kept = vals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return kept.select("column_name", "value", F.col("_rn").cast("int").alias("position"))


def non_numeric_values(df: DataFrame, columns) -> DataFrame:
    """Distinct non-NULL values that do not look like plain numbers."""
    vals = unpivot(df, columns)
    return vals.where(F.col("value").isNotNull() & ~looks_numeric("value")).distinct()


def value_counts(df: DataFrame, column: str, like: str | None = None) -> DataFrame:
    """Frequency of each value, largest first; optional case-sensitive LIKE filter."""
    v = df.select(F.col(column).alias("value"))
    if like is not None:
        v = v.where(F.col("value").like(like))
    return v.groupBy("value").agg(F.count(F.lit(1)).alias("value_count")).orderBy(
        F.col("value_count").desc())


def find_values(df: DataFrame, patterns: dict) -> DataFrame:
    """Distinct non-NULL values of each column that match any of its LIKE patterns.

    ``patterns`` maps columns to lists of patterns. All columns are looked at in one pass.
    """
    found = [F.when(reduce(lambda a, b: a | b, [F.col(c).like(p) for p in likes]),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, likes in patterns.items()]
    return df.select(F.inline(F.array_compact(F.array(*found)))).distinct()


# Text fragments that betray mojibake in a cleaned table.
MOJIBAKE_MARKERS = ("Â", "Ã¯Â»Â¿", "Ã©", "Ã¨", "Ã´", "Ãª", "Ã§")


def encoding_artifacts(tables: dict, markers=MOJIBAKE_MARKERS, examples: int = 5) -> DataFrame:
    """Per table, string column and marker: rows containing it and a few examples.

    Values are first reduced to distinct (column, marker, value) counts; the
    examples are a per-group top-``examples`` (bounded), never a full set.
    """
    parts = []
    marker_arr = F.array(*[F.lit(m) for m in markers])
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        vals = unpivot(df, cols).where(F.col("value").isNotNull())
        hits = vals.select(
            "column_name", "value",
            F.explode(F.filter(marker_arr, lambda m: F.col("value").contains(m))).alias("marker"))
        parts.append(hits.withColumn("table_name", F.lit(name)))
    if not parts:
        raise ValueError("no string columns to inspect")
    hits = reduce(DataFrame.unionByName, parts)
    keys = ["table_name", "column_name", "marker"]
    per_value = hits.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy("value")
    sample = per_value.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= examples)
    ex = sample.groupBy(*keys).agg(F.sort_array(F.collect_list("value")).alias("examples"))
    totals = per_value.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("row_count"))
    return totals.join(ex, keys).select(*keys, "row_count", "examples")


def value_mapping(df: DataFrame, columns, fn, out: str, name: str = "column_name",
                  raw: str = "raw_value") -> DataFrame:
    """One row per column and distinct non-NULL raw value, with ``fn(column, value)``.

    ``fn`` receives the column name and the value Column so a rule can depend
    on the column (for example the year-typo fix of received dates).
    """
    vals = unpivot(df, columns, name, raw).where(F.col(raw).isNotNull()).distinct()
    exprs = None
    for c in columns:
        e = fn(c, F.col(raw))
        exprs = F.when(F.col(name) == c, e) if exprs is None else exprs.when(F.col(name) == c, e)
    return vals.select(name, raw, exprs.alias(out))


def single_mapping(df: DataFrame, column: str, fn, out: str, raw: str = "raw_value") -> DataFrame:
    """One row per distinct non-NULL value of one column, with ``fn(value)``."""
    vals = df.select(F.col(column).alias(raw)).where(F.col(raw).isNotNull()).distinct()
    return vals.select(raw, fn(F.col(raw)).alias(out))
