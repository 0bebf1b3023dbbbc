"""Summary tables kept current as contributions arrive.

A file stream takes new contributions. Each of its batches is summed into parts
(``operators.gifts``), and the five summary tables are built from the parts of all batches,
never from earlier contributions. See ``streaming.batches`` for stops and restarts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from giftledger.operators.gifts import amounts_of, cube_of, gift_parts, merge_parts
from giftledger.plans.common import Star, log, run_timestamp
from giftledger.plans.gold import write_summaries
from giftledger.streaming.batches import MERGE_EVERY, BatchTable, take_new_files


def update_summaries(spark: SparkSession, source: str, star: Star, state: str, out_root: str,
                     run_ts: _dt.datetime | None = None, max_files_per_batch: int | None = None,
                     merge_every: int = MERGE_EVERY) -> None:
    """Take new contributions from ``source`` and bring the five tables under ``out_root`` up to date.

    ``star`` gives the dimensions. The tables are written again even without new
    contributions, so a run that stopped before writing them is made up for.
    """
    table = BatchTable(spark, f"{state}/gifts", merge_parts, merge_every)
    take_new_files(spark, source, f"{state}/_checkpoint", lambda batch, number: table.put(gift_parts(batch), number),
                   max_files_per_batch)
    last = table.last()
    parts = table.until(last)
    write_summaries(star, out_root, run_ts or run_timestamp(), cube_of(parts, star.events, star.recipients),
                    amounts_of(parts, star.events))
    log.info("summaries in %s hold contributions up to batch %s", out_root, last)
