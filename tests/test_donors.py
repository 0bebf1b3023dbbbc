"""Datasets about donors against reference SQL, plain Python versions and hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from giftledger.operators import giving, history, same_person
from giftledger.operators.clean import PARSED_COLUMNS
from giftledger.operators.components import connected_components
from giftledger.operators.names import standardize_contributors
from giftledger.plans import donors as D
from giftledger.schemas import CONTRIBUTOR_COLUMNS, SOURCE_COLUMNS
from giftledger.sources.tables import read_table
from tests import brute_force
from tests.oracle import compare

CASES = [
    (D.thirty_day_peaks, D.THIRTY_DAY_PEAKS_SQL),
    (D.cap_status_changes, D.CAP_STATUS_CHANGES_SQL),
    (D.recipient_summary, D.RECIPIENT_SUMMARY_SQL),
    (D.mistyped_names, D.MISTYPED_NAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert compare(query(spark, tables), sql, tables) > 0


def test_thirty_days_count_both_ends(spark):
    gifts = [("a", dt.date(2025, 1, 1), "100.00"), ("a", dt.date(2025, 1, 30), "100.00"), ("a", dt.date(2025, 1, 31), "50.00"),
             ("a", None, "900.00"), ("a", dt.date(2025, 1, 2), "-5.00"), ("b", dt.date(2025, 1, 1), "-5.00")]
    rows = spark.createDataFrame([(k, d, Decimal(m)) for k, d, m in gifts],
                                 "contributor_key string, contribution_received_date date, monetary_amount decimal(12,2)")
    donors = spark.createDataFrame([("a", "A")], "contributor_key string, contributor_name string")
    assert [tuple(r) for r in giving.thirty_day_peaks(rows, donors).collect()] == [
        ("a", "A", dt.date(2025, 1, 1), Decimal("200.00"), 2, Decimal("100.00"))]


def test_linked_donors_match_plain_python(spark, tables):
    rows = standardize_contributors(read_table(spark, tables, "refiled_contributors")).collect()
    group = {r.contributor_key: r.contributor_key for r in rows}
    places = defaultdict(list)
    for r in rows:
        for i, detail in enumerate(((r.contributor_postal_code, r.contributor_city),
                                    (r.contributor_first_name, r.contributor_last_name, r.contributor_province))):
            if all(v and v.strip(" ") for v in detail):
                places[i, detail].append(r.contributor_key)
    changed = True
    while changed:
        changed = False
        for keys in places.values():
            least = min(group[k] for k in keys)
            for k in keys:
                changed |= group[k] != least
                group[k] = least
    sizes = Counter(group.values())
    got = {r.contributor_key: (r.group_key, r.group_size) for r in D.linked_donor_groups(spark, tables).collect()}
    assert got == {k: (g, sizes[g]) for k, g in group.items()}
    assert max(sizes.values()) > 2


def test_circles_are_sought_among_few_numbered_ties(spark, monkeypatch):
    seen = []

    def components(edges):
        seen.append(edges)
        return connected_components(edges)

    monkeypatch.setattr(same_person, "connected_components", components)
    people = [("e", "ANN", "LEROY", "OTTAWA", "ON", "K1A0A1"), ("d", "JO", "ROY", "OTTAWA", "ON", "K1A0A1"), ("c", "JO", "ROY", "HULL", "ON", "J8X1A1"),
              ("b", "TOM", "ROSS", "LAVAL", "QC", "H7A0A1"), ("a", None, None, None, None, None), ("a", None, None, None, None, None)]
    rows = [(key, "Individuals", None, last, first, None, city, province, postal) for key, first, last, city, province, postal in people]
    donors = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTRIBUTOR_COLUMNS))
    assert sorted(map(tuple, same_person.linked_donor_groups(donors).collect())) == [
        ("a", "a", 2), ("a", "a", 2), ("b", "b", 1), ("c", "c", 3), ("d", "c", 3), ("e", "c", 3)]
    assert [kind for _, kind in seen[0].dtypes] == ["bigint", "bigint"]
    assert seen[0].where("a != b").count() == 3


def test_names_one_edit_apart(spark):
    names = [("JOHN", "SMITH"), ("JON", "SMITH"), ("ANN", "LEROY"), ("ANN", "LE ROY"), ("JOHN", "SMYTHE"), ("JOHN", "SMIHT"), (" ", "X")]
    rows = [(str(i), "Individuals", None, last, first, None, None, None, None) for i, (first, last) in enumerate(names)]
    donors = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTRIBUTOR_COLUMNS))
    assert {(r.name_a, r.name_b) for r in same_person.mistyped_names(donors).collect()} == {
        ("JOHN SMITH", "JON SMITH"), ("ANN LE ROY", "ANN LEROY")}


def test_history_keeps_every_version(spark):
    def edition(**cities):
        rows = [(k, "t", "n", None, None, None, city, None, None) for k, city in cities.items()]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTRIBUTOR_COLUMNS))

    editions = [edition(a="X", b="X", c=None), edition(a="Y", c=None, d="Z"), edition(a="Y", b="X", c=None)]
    table = history.first_edition(editions[0])
    for number, donors in enumerate(editions[1:], 2):
        table = history.take_edition(table, donors, number)
    got = {(r.contributor_key, r.version): (r.first_edition, r.last_edition, r.is_current, r.changed_columns, r.contributor_city)
           for r in table.collect()}
    assert got == {
        ("a", 1): (1, 1, False, [], "X"), ("a", 2): (2, 3, True, ["contributor_city"], "Y"),
        ("b", 1): (1, 1, False, [], "X"), ("b", 2): (3, 3, True, [], "X"),
        ("c", 1): (1, 3, True, [], None), ("d", 1): (2, 2, False, [], "Z")}
    assert history.take_edition(table, editions[2], 3) is table


def test_history_holds_each_edition(spark, tables):
    table = D.donor_history(spark, tables)
    for number, name in enumerate(("silver_contributors", "refiled_contributors"), 1):
        standing = table.where(f"first_edition <= {number} AND last_edition >= {number}").select(*CONTRIBUTOR_COLUMNS)
        filed = read_table(spark, tables, name).select(*CONTRIBUTOR_COLUMNS)
        assert sorted(map(str, standing.collect())) == sorted(map(str, filed.collect()))


def test_cleaning_losses(spark, tables):
    raw = [r.asDict() for r in read_table(spark, tables, "filing_rows").collect()]
    records = dict.fromkeys(tuple(r[c] for c in SOURCE_COLUMNS) for r in raw)
    expected = defaultdict(lambda: (0, Decimal(0)))
    for before, after in zip(records, brute_force.clean_rows(raw)):
        for c, value in zip(SOURCE_COLUMNS, before):
            if c in PARSED_COLUMNS and value and value.strip() and after[c] is None:
                n, total = expected[c, value]
                expected[c, value] = n + 1, total + after["total_amount"]
    got = {(r.column_name, r.raw_value): (r.record_count, r.total_amount) for r in D.cleaning_losses(spark, tables).collect()}
    assert got == dict(expected) and len({c for c, _ in got}) > 3
