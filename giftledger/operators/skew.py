"""Joins on a key of which a few values hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many keys are sent to every executor.
HOT_KEYS = 20_000

# The keys that ``join_spreading_hot_keys`` looks for, and how many candidates its sketch counts.
FREQUENT_KEYS = 1_000
COUNTED_KEYS = 16_384


def join_weighted(rows: DataFrame, lookup: DataFrame, on: Sequence[str], weight: str,
                  how: str = "inner", hot_keys: int = HOT_KEYS) -> DataFrame:
    """Join ``rows`` with ``lookup``, spreading the keys that many rows share.

    ``lookup`` has one row per key, and its column ``weight`` says how many of
    ``rows`` hold that key; the result lacks that column. Keys with more than one
    in ``hot_keys`` of all rows are broadcast, so their rows stay in the tasks that
    read them. There can't be more than ``hot_keys`` of these, whatever the data.
    The other keys meet in a shuffle. ``how`` is ``inner`` or ``left``. Both inputs are
    read more than once, so they should be written tables.
    """
    on = list(on)
    total, least, most = lookup.agg(F.sum(weight), F.min(weight), F.max(weight)).first()
    hot = F.col(weight) * hot_keys > (total or 0)
    values = lookup.drop(weight)
    if total is None or least * hot_keys > total:
        return rows.join(F.broadcast(values), on, how)
    if most * hot_keys <= total:
        return rows.join(values, on, how)
    hot_values = F.broadcast(lookup.where(hot).drop(weight))
    spread = rows.join(hot_values, on, "inner")
    rest = rows.join(F.broadcast(lookup.where(hot).select(*on)), on, "left_anti")
    return spread.unionByName(rest.join(lookup.where(~hot).drop(weight), on, how))


def join_spreading_hot_keys(rows: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``lookup`` (one row per key) when nothing is known about the keys.

    A sketch of frequent values finds up to ``FREQUENT_KEYS`` keys that hold the most
    rows. Their lookup rows are broadcast, so rows with these keys, and rows without a
    key, stay in the tasks that read them. The others meet in a shuffle, where no
    key holds more than a small share. The sketch only decides which way a row goes;
    the result is that of a plain join. ``how`` is ``left`` or ``inner``. ``rows`` is read three
    times, first for its key alone, so it should be a table or close to one.
    """
    mark = "_hot"
    while mark in rows.columns or mark in lookup.columns:
        mark += "_"
    top = rows.agg(F.call_function("approx_top_k", F.col(on), F.lit(FREQUENT_KEYS), F.lit(COUNTED_KEYS)).alias("top"))
    hot = top.select(F.explode("top.item").alias(on)).where(F.col(on).isNotNull())
    marked = rows.join(F.broadcast(hot.withColumn(mark, F.lit(True))), on, "left")
    stays = F.col(mark).isNotNull() | F.col(on).isNull()
    known = F.broadcast(lookup.join(F.broadcast(hot), on, "left_semi"))
    return (marked.where(stays).drop(mark).join(known, on, how)
            .unionByName(marked.where(~stays).drop(mark).join(lookup, on, how)))
