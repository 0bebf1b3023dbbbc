"""Column functions on small hand-made values, edge cases included.

All names, codes and amounts below are made up for the tests; the garbled
strings are produced here by reading UTF-8 bytes as Latin-1.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from giftledger.functions import keys as K
from giftledger.functions import names as N
from giftledger.functions import rules as R
from giftledger.functions import standardize as S
from giftledger.functions import text as TX
from giftledger.functions.privacy import mask_columns


def garble(text: str, times: int = 1) -> str:
    """Text saved as UTF-8 and read back as Latin-1, ``times`` times (made-up damage)."""
    for _ in range(times):
        text = text.encode("utf-8").decode("latin-1")
    return text


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_repair_mojibake(spark):
    values = [garble("Québec"), garble("Québec", 2), "DELEAUÂ", "CHÂTEAUGUAY", "JOÃO",
              garble("Lac—Nord"), "  plain  ", None]
    assert apply(spark, TX.repair_mojibake, values) == [
        "Québec", "Québec", "DELEAU", "CHTEAUGUAY", "JOÃO", garble("Lac—Nord"), "plain", None]


def test_repair_keeps_values_above_latin1(spark):
    # a value holding Ã next to a character outside Latin-1 is left as it is
    assert apply(spark, TX.repair_mojibake, ["Ã© Ω"]) == ["Ã© Ω"]


def test_strip_bom(spark):
    assert apply(spark, TX.strip_bom, ["ï»¿Candidates", "\ufeffCandidates", " Candidates", None]) == [
        "Candidates", "Candidates", " Candidates", None]


def test_replace_garbled_literals(spark):
    assert apply(spark, TX.replace_garbled_literals, ["QuÃ©bec", "Ã¨re", "Ã‰cole", "x"]) == [
        "Québec", "ère", "École", "x"]


def test_canonicalize_label(spark):
    assert apply(spark, TX.canonicalize_label, ["Bloc QuÃ©bÃ©cois", "Rhinoceros Party", "Other", None]) == [
        "Bloc Québécois", "Parti Rhinocéros Party", "Other", None]


def test_montreal_variants(spark):
    assert apply(spark, TX.repair_montreal_variants,
                 ["montr?al", "MONTREAL-EST", "MONTREAL", "MONTROSE", "Laval"]) == [
        "MONTRÉAL", "MONTRÉAL-EST", "MONTREAL", "MONTROSE", "LAVAL"]


def test_standardize_province(spark):
    values = ["ONT.", "On", "Ontario", "aQC", garble("Québec"), "Albuquerque", "PEI", "B.C.",
              "MANITOBA", "7", "M4B 1N7", "MI", " ", None]
    assert apply(spark, S.standardize_province, values) == [
        "ON", "ON", "ON", "QC", "QC", "QC", "PE", None, None, None, None, None, None, None]


def test_postal_city_sentinels(spark):
    assert apply(spark, S.normalize_postal_code, ["k1a 0b1", "K1A  0B1", "k1a\t0b1", None]) == [
        "K1A0B1", "K1A0B1", "K1A0B1", None]
    assert apply(spark, S.normalize_city, ["  Montréal ", None]) == ["MONTRÉAL", None]
    assert apply(spark, S.nullify_sentinels, ["None", " None ", "  ", "", "none", "NONE", "x "]) == [
        None, None, None, None, "none", "NONE", "x "]


def test_dates(spark):
    assert apply(spark, lambda c: S.parse_date(S.fix_year_typo(c)),
                 ["0025-04-07", "0024-04-07", "2025-1-5", " 2025-12-31 ", "2025-02-30", "2025-13-01",
                  "31/12/2025", "", None]) == [
        dt.date(2025, 4, 7), dt.date(24, 4, 7), dt.date(2025, 1, 5), dt.date(2025, 12, 31),
        None, None, None, None, None]


def test_amounts(spark):
    assert apply(spark, S.parse_amount,
                 [".23", "5.", " 100.00", "-50.00", "1,000.00", "abc", "", "1e3", "1.005",
                  "99999999999.99", None]) == [
        Decimal("0.23"), Decimal("5.00"), Decimal("100.00"), Decimal("-50.00"), None, None, None,
        None, Decimal("1.01"), None, None]


def test_recipient_id(spark):
    assert apply(spark, S.parse_int_id, [" 42 ", "N/A", "", "99999999999", None]) == [
        42, None, None, None, None]


def test_contributor_key(spark):
    df = spark.createDataFrame(
        [("Smith", "Jo", "K1A0B1"), (" SMITH ", "jo", "K1A0B1"), ("Smith", "Jo", "K1A0B2"),
         (None, None, None)],
        "contributor_last_name string, contributor_first_name string, contributor_postal_code string")
    keys = [r[0] for r in df.select(K.contributor_key()).collect()]
    assert keys[0] == keys[1] != keys[2]
    assert keys[3] == hashlib.sha256(b"||").hexdigest()
    assert keys[0] == hashlib.sha256("SMITH|JO|K1A0B1".encode()).hexdigest()


def test_name_cleanup(spark):
    df = spark.createDataFrame(
        [("Jean-Luc", "p.", "O'Neil", "O'Neil, Jean-Luc p."), (None, None, "Côté", "Smith, J."),
         ("Ann", ".", "Lee", "Lee, Ann")],
        "f string, m string, l string, n string")
    cleaned = df.select(N.clean_alpha("f").alias("f"), N.clean_initial("m").alias("m"),
                        N.clean_alpha("l").alias("l"), "n")
    rows = cleaned.select("l", N.build_full_name("f", "m", "l", "n").alias("full")).collect()
    assert [tuple(r) for r in rows] == [("ONEIL", "JEANLUC P ONEIL"), ("CT", "SMITH J"),
                                        ("LEE", "ANN LEE")]


@pytest.mark.parametrize("total,status,refund,reportable", [
    ("2999.99", "under_cap", "0.00", True), (None, "under_cap", "0.00", None),
    ("3000.00", "approaching_cap", "0.00", True), ("3424.99", "approaching_cap", "0.00", True),
    ("3425.00", "at_cap", "0.00", True), ("3425.01", "over_cap", "0.01", True),
    ("19900.00", "over_cap", "16475.00", True), ("200.00", "under_cap", "0.00", False),
    ("200.01", "under_cap", "0.00", True),
])
def test_cap_rules(spark, total, status, refund, reportable):
    df = spark.createDataFrame([(total,)], "t string").select(F.col("t").cast("decimal(14,2)").alias("t"))
    row = df.select(R.cap_status("t"), R.refund_amount("t"), R.is_eo_reportable("t")).first()
    assert (row[0], row[1], row[2]) == (status, Decimal(refund), reportable)


def test_pattern_rules(spark):
    df = spark.createDataFrame([(11, "49.99", 3), (10, "49.99", 2), (11, "50.00", 1)],
                               "n long, a string, r int").select(
        "n", F.col("a").cast("decimal(14,2)").alias("a"), "r")
    rows = df.select(R.is_structuring_pattern("n", "a"), R.is_multi_recipient("r")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (False, False)]


def test_identity_rules(spark):
    df = spark.createDataFrame([("ON", "A", "B"), ("BC", " ", "B"), (None, "", " "), (" on ", None, "B")],
                               "p string, f string, l string")
    rows = df.select(R.is_non_home_province("p"), R.is_province_unknown("p"),
                     R.is_missing_name("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(False, False, False), (True, False, False),
                                        (False, True, True), (False, False, False)]


def test_mask(spark):
    df = spark.createDataFrame([("k", "Ann Lee", None)], "contributor_key string, contributor_name string, contributor_postal_code string")
    row = mask_columns(df, ["contributor_name", "contributor_postal_code"]).first()
    assert row.contributor_key == "k" and row.contributor_postal_code is None
    assert not set("Ann Lee") & set(row.contributor_name)
    assert mask_columns(df, ["contributor_name"], reveal=True).first().contributor_name == "Ann Lee"
