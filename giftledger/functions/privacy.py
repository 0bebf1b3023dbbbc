"""Masked projections of donor data.

The mask replaces a value by a fixed token, so nothing of the original can be
read back; NULL stays NULL so completeness is still visible. The donor key is
an unsalted hash of name parts, so a masked view is not anonymous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.functions.util import as_col

MASK_TOKEN = "*****"

MASKED_DONOR_COLUMNS = (
    "contributor_name",
    "contributor_first_name",
    "contributor_last_name",
    "contributor_middle_initial",
    "contributor_postal_code",
)


def mask(c, token: str = MASK_TOKEN) -> Column:
    c = as_col(c)
    return F.when(c.isNotNull(), F.lit(token))


def mask_columns(df: DataFrame, columns, reveal: bool = False) -> DataFrame:
    """Mask ``columns`` unless ``reveal``; other columns and the order stay."""
    if reveal:
        return df
    return df.withColumns({c: mask(c) for c in columns if c in df.columns})


def masked_contributors(df: DataFrame, reveal: bool = False) -> DataFrame:
    return mask_columns(df, MASKED_DONOR_COLUMNS, reveal)
