"""Column functions that repair damaged text.

The filings were saved as UTF-8, read back as Latin-1 (once or twice) and
saved again, so ``é`` shows up as ``Ã©`` or ``Ã\\x83Â©``. Every function here
is a ``Column -> Column`` expression built from Spark built-ins, so it runs
inside whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftledger.functions.util import as_col

# Any character outside Latin-1; such a value cannot be a Latin-1 reading of bytes.
_ABOVE_LATIN1 = r"[^\x{0000}-\x{00FF}]"


def undo_latin1_once(c, guard: str = "Ã") -> Column:
    """One repair pass: if the text holds ``Ã``, contains only Latin-1
    characters, and those characters taken as bytes are valid UTF-8, return
    that UTF-8 text; otherwise return the value unchanged.

    The re-encoding sits inside the ``when`` branch, so it only runs for the
    few values that hold ``Ã`` (the guard short-circuits on ``contains``), and
    the Latin-1 check guarantees ``encode`` never meets a character it cannot
    map. ``try_validate_utf8`` gives NULL for invalid bytes, which keeps the value.
    """
    c = as_col(c)
    candidate = c.contains(guard) & ~c.rlike(_ABOVE_LATIN1)
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(candidate, decoded), c)


def repair_mojibake(c, passes: int = 2, drop_circumflex_a: bool = True, guard: str = "Ã") -> Column:
    """Undo double encoding ``passes`` times, then delete every ``Â`` and trim.

    ``guard`` is the character whose presence marks a value as damaged (``Ã``
    by default; ``Â`` is the other common choice).

    Deleting ``Â`` also damages a real ``CHÂTEAUGUAY``; that is the documented
    default because the cleaned names feed the donor keys. Pass
    ``drop_circumflex_a=False`` to keep such letters.
    """
    out = as_col(c)
    for _ in range(passes):
        out = undo_latin1_once(out, guard)
    if drop_circumflex_a:
        out = F.replace(out, F.lit("Â"), F.lit(""))
    return F.trim(out)


# A byte-order mark as read through Latin-1 (three characters), or the real one.
_LEADING_BOM = "^(?:\u00ef\u00bb\u00bf|\ufeff)"


def strip_bom(c) -> Column:
    """Remove one leading byte-order mark, garbled or not; nothing else."""
    return F.regexp_replace(as_col(c), _LEADING_BOM, "")


# Ordered literal replacements for garbled é, è and É (‰ is U+2030).
GARBLED_LITERALS = (
    ("Ã©", "é"),
    ("Ã¨", "è"),
    ("Ã‰", "É"),
    ("ÃÂ©", "é"),
    ("ÃÂ¨", "è"),
    ("ÃÂ‰", "É"),
)


def replace_garbled_literals(c, pairs=GARBLED_LITERALS) -> Column:
    """Apply literal replacements in order, each on the previous result."""
    out = as_col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


# Party-name rules: when every substring occurs (case-sensitive), use the label.
PARTY_LABEL_RULES = (
    (("Bloc", "cois"), "Bloc Québécois"),
    (("Rhinoc", "Party"), "Parti Rhinocéros Party"),
)


def canonicalize_label(c, rules=PARTY_LABEL_RULES) -> Column:
    """First rule whose substrings all occur gives the label; else unchanged."""
    c = as_col(c)
    out = None
    for parts, label in rules:
        cond = None
        for p in parts:
            cond = c.contains(p) if cond is None else cond & c.contains(p)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(c) if out is not None else c


# Legitimate city spellings that start with MONTR and must not be rewritten.
MONTREAL_KEEP = (
    "MONTREAL",
    "MONTRÉAL",
    "MONTRÉAL-NORD",
    "MONTRÉAL-OUEST",
    "MONTREAL-NORD",
    "MONTREAL-OUEST",
    "MONTREAL OUEST",
    "MONTREAL WEST",
    "MONTREAL-LACHINE",
    "MONTREAL. ARR ST LAURENT",
    "LASALLE MONTREAL",
    "WEST MONTROSE",
    "MONTROSE",
)


def repair_montreal_variants(c, keep=MONTREAL_KEEP) -> Column:
    """Upper-case a city and rewrite garbled Montréal spellings.

    If the upper-cased value starts with MONTR, contains AL and is not a kept
    spelling, every shortest run from MONTR to the next AL becomes MONTRÉAL.
    """
    up = F.upper(as_col(c))
    garbled = up.startswith("MONTR") & up.contains("AL") & ~up.isin(*keep)
    return F.when(garbled, F.regexp_replace(up, "MONTR.*?AL", "MONTRÉAL")).otherwise(up)
