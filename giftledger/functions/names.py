"""Donor name clean-up.

The default keeps only ASCII letters, so accented letters are deleted
(``Côté`` becomes ``CT``) and a Greek-only name becomes empty. Pass
``unicode_letters=True`` to keep letters of any script instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftledger.functions.util import as_col, is_present


def _not_letters(unicode_letters: bool, keep_space: bool) -> str:
    letters = r"\p{L}" if unicode_letters else "A-Za-z"
    return f"[^{letters}\\s]" if keep_space else f"[^{letters}]"


def collapse_spaces(c) -> Column:
    """White-space runs become one space; outer spaces trimmed."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def clean_alpha(c, unicode_letters: bool = False) -> Column:
    """If present: keep letters and white space, trim, upper-case; else unchanged."""
    c = as_col(c)
    cleaned = F.upper(F.trim(F.regexp_replace(c, _not_letters(unicode_letters, True), "")))
    return F.when(is_present(c), cleaned).otherwise(c)


def clean_initial(c, unicode_letters: bool = False) -> Column:
    """If present: letters only, upper-cased (so ``.`` becomes empty); else NULL."""
    c = as_col(c)
    cleaned = F.upper(F.regexp_replace(c, _not_letters(unicode_letters, False), ""))
    return F.when(is_present(c), cleaned)


def letters_only_name(c, unicode_letters: bool = False) -> Column:
    """Name reduced to letters and single spaces, upper-cased; NULL stays NULL."""
    return F.upper(collapse_spaces(F.regexp_replace(as_col(c), _not_letters(unicode_letters, True), "")))


def build_full_name(first, middle, last, name, unicode_letters: bool = False) -> Column:
    """``first middle last`` when first and last are present; else ``name`` reduced.

    The middle part is skipped when NULL; white-space runs collapse to one
    space. Case is kept as given, so callers pass cleaned or raw parts.
    """
    first, middle, last = as_col(first), as_col(middle), as_col(last)
    joined = collapse_spaces(F.concat_ws(" ", first, middle, last))
    return F.when(is_present(first) & is_present(last), joined).otherwise(
        letters_only_name(name, unicode_letters)
    )
