"""Plain-Python versions of the cleaning and star-schema rules.

Row by row and deliberately naive, so they can check the Spark jobs on small
tables. They follow the written rules, not the Spark code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

from giftledger.schemas import REPAIRED_COLUMNS, SENTINEL_COLUMNS, SOURCE_COLUMNS

PROVINCES = [
    ("AB", {"AB", "ALBERTA"}), ("BC", {"BC", "BRITISH COLUMBIA"}), ("MB", {"MB"}), ("NB", {"NB"}),
    ("NL", {"NL"}), ("NS", {"NS"}), ("NT", {"NT"}), ("NU", {"NU"}),
    ("ON", {"ON", "ONT", "ONTARIO"}), ("PE", {"PE", "PEI"}), ("QC", {"QC", "AQC"}),
    ("SK", {"SK", "SASKATCHEWAN"}), ("YT", {"YT"}),
]


def trim(v):
    return None if v is None else v.strip(" ")


def repair(v, passes=2):
    if v is None:
        return None
    for _ in range(passes):
        if "Ã" in v and all(ord(ch) <= 0xFF for ch in v):
            try:
                v = v.encode("latin-1").decode("utf-8")
            except UnicodeDecodeError:
                pass
    return v.replace("Â", "").strip(" ")


def strip_bom(v):
    if v is None:
        return None
    for bom in ("\u00ef\u00bb\u00bf", "\ufeff"):
        if v.startswith(bom):
            return v[len(bom):]
    return v


def province(v):
    if v is None:
        return None
    p = v.strip(" ").upper()
    if p.endswith("."):
        p = p[:-1]
    for code, names in PROVINCES:
        if p in names or (code == "QC" and ("QU" in p or "BEC" in p)):
            return code
    return None


def postal(v):
    return None if v is None else re.sub(r"[ \t\n\x0b\f\r]", "", v).upper()


def sentinel(v):
    return None if v is not None and v.strip(" ") in ("None", "") else v


def parse_date(v):
    if v is None:
        return None
    t = v.strip(" ")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def parse_amount(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("1e10") else None


def parse_id(v):
    t = trim(v)
    if t is None or not re.fullmatch(r"[0-9]+", t):
        return None
    n = int(t)
    return n if n < 2**31 else None


def clean_rows(raw_rows):
    """Deduplicate and clean dict rows (with lineage) as the cleaning rules say."""
    best = {}
    for r in raw_rows:
        k = tuple(r[c] for c in SOURCE_COLUMNS)
        lin = (r["_source_file"], r["_ingested_at"])
        if k not in best or lin < best[k]:
            best[k] = lin
    out = []
    for k, (src, ts) in best.items():
        r = dict(zip(SOURCE_COLUMNS, k))
        for c in REPAIRED_COLUMNS:
            r[c] = repair(r[c])
        r["political_entity"] = strip_bom(r["political_entity"])
        r["contributor_province"] = province(r["contributor_province"])
        r["contributor_postal_code"] = postal(r["contributor_postal_code"])
        city = r["contributor_city"]
        r["contributor_city"] = None if city is None else city.strip(" ").upper()
        for c in SENTINEL_COLUMNS:
            r[c] = sentinel(r[c])
        rd = r["contribution_received_date"]
        if rd is not None and rd.startswith("0025-"):
            rd = "2025-" + rd[5:]
        r["contribution_received_date"] = parse_date(rd)
        r["fiscal_election_date"] = parse_date(r["fiscal_election_date"])
        r["monetary_amount"] = parse_amount(r["monetary_amount"])
        r["non_monetary_amount"] = parse_amount(r["non_monetary_amount"])
        r["recipient_id"] = parse_id(r["recipient_id"])
        zero = Decimal("0.00")
        r["total_amount"] = (r["monetary_amount"] or zero) + (r["non_monetary_amount"] or zero)
        fd = r["fiscal_election_date"]
        r["fiscal_year"] = fd.year if fd else None
        r["_source_file"], r["_ingested_at"] = src, ts
        out.append(r)
    return out


def _part(v):
    return (v or "").strip(" ").upper()


def contributor_key(r):
    text = "|".join(_part(r[c]) for c in
                    ("contributor_last_name", "contributor_first_name", "contributor_postal_code"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def event_key(r):
    d = r["fiscal_election_date"]
    text = _part(r["electoral_event"]) + "|" + (d.isoformat() if d else "")
    if d and d.year < 1000:
        text = _part(r["electoral_event"]) + "|" + f"{d.year:04d}-{d.month:02d}-{d.day:02d}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _order(r, cols):
    return tuple((r[c] is None, r[c] if r[c] is not None else "") for c in cols)


def smallest(rows, key, cols):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or _order(r, cols) < _order(best[k], cols):
            best[k] = r
    return best
