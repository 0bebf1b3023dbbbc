"""Header normalisation, parser properties, table writes and the year split."""

from __future__ import annotations


import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from giftledger.functions import standardize as S
from giftledger.sources import split as SP
from giftledger.sources.landing import clean_col_name, normalize_headers
from giftledger.sources.tables import read_log, row_counts, scratch_folder, write_tables
from tests import brute_force as B


def test_clean_col_name():
    assert clean_col_name("ï»¿Political Entity") == "political_entity"
    assert clean_col_name("Fiscal/Election date") == "fiscal_election_date"
    assert clean_col_name("Non-Monetary amount") == "non_monetary_amount"
    assert clean_col_name("a - b") == "a___b"
    assert clean_col_name("  Contributor Postal code (main) ") == "contributor_postal_code_main"


def test_header_collision_fails():
    with pytest.raises(ValueError):
        normalize_headers(["Form ID", "form id"])


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(0, 12000), st.integers(0, 14), st.integers(0, 33)),
    st.builds(lambda y, m, d: f" {y:04d}-{m:02d}-{d:02d} ", st.integers(1, 9999), st.integers(1, 12), st.integers(1, 31)),
    st.text(alphabet="0123456789-/ .", max_size=12),
)
AMOUNT_TEXT = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,4})? ?\Z"),
    st.text(alphabet="0123456789.,-+ e", max_size=10),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=1, max_size=60), st.lists(AMOUNT_TEXT, min_size=1, max_size=60))
def test_parsers_match_plain_python(spark, dates, amounts):
    got_dates = [r[0] for r in spark.createDataFrame([(v,) for v in dates], "v string")
                 .select(S.parse_date("v")).collect()]
    assert got_dates == [B.parse_date(v) for v in dates]
    got_amounts = [r[0] for r in spark.createDataFrame([(v,) for v in amounts], "v string")
                   .select(S.parse_amount("v")).collect()]
    assert got_amounts == [B.parse_amount(v) for v in amounts]


def test_year_split_round_trip(spark):
    # made-up records: two valid dates, one invalid, one blank, one with a comma and a quote
    headers = ["ï»¿Name", "Fiscal/Election date", "Note"]
    cols = ["name", "fiscal_election_date", "note"]
    rows = [("Ann", "2025-12-31", " lead space"), ("Bob", "2026-1-5", 'say "hi", ok'),
            ("Cy", "2025-02-30", None), ("Di", None, "x"), ("Éva", "31/12/2025", "é")]
    df = spark.createDataFrame(rows, "name string, fiscal_election_date string, note string")
    base = scratch_folder(spark, "test-split")
    SP.write_year_split(df, cols, headers, f"{base}/by_year", f"{base}/rescued", encoding="UTF-8")
    from giftledger.sources.landing import read_raw_csv

    back = read_raw_csv(spark, f"{base}/by_year", cols, encoding="UTF-8")
    got = sorted((r.name, r.fiscal_election_date, r.note, r.year) for r in back.collect())
    assert got == [("Ann", "2025-12-31", " lead space", 2025), ("Bob", "2026-1-5", 'say "hi", ok', 2026)]
    rescued = read_raw_csv(spark, f"{base}/rescued", cols, encoding="UTF-8")
    assert sorted(r.name for r in rescued.collect()) == ["Cy", "Di", "Éva"]
    summary = {r.year: r.row_count for r in SP.year_summary(df).collect()}
    assert summary == {2025: 1, 2026: 1, None: 3}


def test_concurrent_writes_and_counts(spark):
    base = scratch_folder(spark, "test-writes")
    frames = {f"t{i}": spark.range(i * 10).withColumn("k", F.col("id") % 3) for i in range(1, 6)}
    write_tables((df, f"{base}/{n}", {"layout": ["k"], "bounded": i % 2 == 0})
                 for i, (n, df) in enumerate(frames.items()))
    counts = row_counts({n: read_log(spark, f"{base}/{n}") for n in frames})
    assert counts == {f"t{i}": i * 10 for i in range(1, 6)}


def test_ingest_fails_on_a_file_with_another_header(spark):
    import os

    from giftledger.sources.landing import load_landing_files

    folder = scratch_folder(spark, "test-headers").replace("file:", "")
    os.makedirs(folder)
    # made-up landing files: the second one has its columns in another order
    files = {"a.csv": "\ufeffForm ID,Monetary amount\n1,10.00\n",
             "b.csv": "\ufeffMonetary amount,Form ID\n20.00,2\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    good = load_landing_files(spark, [os.path.join(folder, "a.csv")])
    assert [tuple(r)[:2] for r in good.collect()] == [("1", "10.00")]
    assert good.columns[:2] == ["form_id", "monetary_amount"]
    with pytest.raises(Exception):
        load_landing_files(spark, [os.path.join(folder, n) for n in files]).collect()


def test_lines_of_spaces_are_no_records(spark, tmp_path):
    from giftledger.sources.landing import read_raw_csv

    (tmp_path / "a.csv").write_text("x,y\n1,2\n   \n\n,\n3\n")
    assert sorted(map(tuple, read_raw_csv(spark, str(tmp_path / "a.csv"), ["x", "y"]).collect()), key=str) == [
        ("1", "2"), ("3", None), (None, None)]
