"""Column functions that standardise codes, sentinels, dates and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftledger.functions.util import as_col

# Spellings that map to a province code by exact match (after trim, upper-case
# and removal of one trailing dot), in rule order. Quebec is handled by a
# separate containment rule, see ``standardize_province``.
PROVINCE_ALIASES = (
    ("AB", ("AB", "ALBERTA")),
    ("BC", ("BC", "BRITISH COLUMBIA")),
    ("MB", ("MB",)),
    ("NB", ("NB",)),
    ("NL", ("NL",)),
    ("NS", ("NS",)),
    ("NT", ("NT",)),
    ("NU", ("NU",)),
    ("ON", ("ON", "ONT", "ONTARIO")),
    ("PE", ("PE", "PEI")),
    ("QC", ("QC", "AQC")),
    ("SK", ("SK", "SASKATCHEWAN")),
    ("YT", ("YT",)),
)
# Quebec also matches any spelling containing one of these fragments.
QUEBEC_FRAGMENTS = ("QU", "BEC")


def standardize_province(c, aliases=PROVINCE_ALIASES) -> Column:
    """Map a raw province spelling to one of 13 codes, or NULL when unrecognised."""
    p = F.regexp_replace(F.upper(F.trim(as_col(c))), r"\.$", "")
    out = None
    for code, spellings in aliases:
        cond = p.isin(*spellings)
        if code == "QC":
            for frag in QUEBEC_FRAGMENTS:
                cond = cond | p.contains(frag)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


def normalize_postal_code(c) -> Column:
    """Remove every white-space character and upper-case; no format check."""
    return F.upper(F.regexp_replace(as_col(c), r"\s", ""))


def normalize_city(c) -> Column:
    """Trim spaces and upper-case; accents are kept."""
    return F.upper(F.trim(as_col(c)))


SENTINELS = ("None", "")


def nullify_sentinels(c, sentinels=SENTINELS) -> Column:
    """NULL when the trimmed value is a sentinel (case-sensitive); else unchanged."""
    c = as_col(c)
    return F.when(F.trim(c).isin(*sentinels), F.lit(None).cast("string")).otherwise(c)


def fix_year_typo(c, typo: str = "0025-", fix: str = "2025-") -> Column:
    """Replace a leading year typo such as ``0025-`` by ``2025-``."""
    return F.regexp_replace(as_col(c), "^" + typo, fix)


_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(c) -> Column:
    """Trimmed ``yyyy-m-d`` text naming a real calendar date, else NULL."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-M-d"))


_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_amount(c, precision: int = 12, scale: int = 2) -> Column:
    """Plain-number text (trimmed) as a decimal rounded half up, else NULL.

    ``.23`` and ``5.`` are numbers; ``1,000.00``, ``1e3``, ``abc`` and blank are not.
    Values that do not fit the decimal type give NULL.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def parse_int_id(c) -> Column:
    """Trimmed all-digit text as INT, else NULL (also on overflow)."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


# Raw text that looks like a plain number: optional white space, optional
# minus, digits, an optional dot, any digits, optional white space.
NUMERIC_LOOKING = r"^\s*-?\d+\.?\d*\s*$"


def looks_numeric(c) -> Column:
    return as_col(c).rlike(NUMERIC_LOOKING)
