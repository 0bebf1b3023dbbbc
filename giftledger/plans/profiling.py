"""Profiling datasets and cleaning-rule previews over a folder of tables.

The previews show, for each distinct raw value of a column, what a cleaning
rule turns it into, so a reviewer can audit a rule on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.functions import standardize as S
from giftledger.functions import text as TX
from giftledger.operators import profile as P
from giftledger.operators.clean import LITERAL_REPAIR_COLUMNS
from giftledger.plans.common import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    EVENTS,
    LANDING_TABLE,
    RAW_TABLE,
    RECIPIENTS,
    read_raw,
)
from giftledger.schemas import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    DATE_COLUMNS,
    REPAIRED_COLUMNS,
    SENTINEL_COLUMNS,
    SOURCE_COLUMNS,
)
from giftledger.sources.tables import read_table



# --- profiles ------------------------------------------------------------------------

def table_shape(spark: SparkSession, root: str) -> DataFrame:
    names = (RAW_TABLE, LANDING_TABLE, CONTRIBUTIONS, CONTRIBUTORS, RECIPIENTS, EVENTS)
    return P.table_shape({n: read_table(spark, root, n) for n in names})


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_values(read_raw(spark, root), CATEGORICAL_COLUMNS)


def blank_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.blank_counts(read_raw(spark, root), SOURCE_COLUMNS)


def duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_stats(read_raw(spark, root), SOURCE_COLUMNS)


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return P.key_cardinality(read_raw(spark, root))


def lowest_values(spark: SparkSession, root: str) -> DataFrame:
    return P.lowest_values(read_raw(spark, root), DATE_COLUMNS, 20)


def non_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    return P.non_numeric_values(read_raw(spark, root), AMOUNT_COLUMNS)


def province_counts(spark: SparkSession, root: str) -> DataFrame:
    """Donors per province code in the donor dimension."""
    return P.value_counts(read_table(spark, root, CONTRIBUTORS), "contributor_province")


def montreal_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw city spellings that look like Montréal, with their frequency."""
    return P.value_counts(read_raw(spark, root), "contributor_city", "%MONTR%")


#: Patterns of garbled district names and of party names with variant spellings.
SUSPECT_VALUES = {
    "electoral_district": ["%Â%"],
    "political_party_of_recipient": ["%Bloc%", "%Parti%"],
}


def find_values(spark: SparkSession, root: str, patterns=SUSPECT_VALUES) -> DataFrame:
    """Raw values that match any of their column's patterns."""
    return P.find_values(read_raw(spark, root), patterns)


def party_spelling_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw party names containing Bloc or Parti, to spot variant spellings."""
    parties = {k: v for k, v in SUSPECT_VALUES.items() if k == "political_party_of_recipient"}
    return find_values(spark, root, parties).select("value")


def encoding_artifacts(spark: SparkSession, root: str) -> DataFrame:
    names = (RAW_TABLE, CONTRIBUTIONS, CONTRIBUTORS, RECIPIENTS, EVENTS)
    return P.encoding_artifacts({n: read_table(spark, root, n) for n in names})


# --- cleaning-rule previews -------------------------------------------------------------------

def repair_mojibake(spark: SparkSession, root: str) -> DataFrame:
    return P.value_mapping(read_raw(spark, root), REPAIRED_COLUMNS,
                           lambda c, v: TX.repair_mojibake(v), "repaired")


def strip_bom(spark: SparkSession, root: str) -> DataFrame:
    return P.single_mapping(read_raw(spark, root), "political_entity", TX.strip_bom, "political_entity")


def replace_garbled_literals(spark: SparkSession, root: str) -> DataFrame:
    return P.value_mapping(read_raw(spark, root), LITERAL_REPAIR_COLUMNS,
                           lambda c, v: TX.replace_garbled_literals(v), "replaced")


def canonicalize_party_labels(spark: SparkSession, root: str) -> DataFrame:
    r = read_table(spark, root, RECIPIENTS)
    return r.select("recipient_id", TX.canonicalize_label("political_party").alias("political_party"))


def repair_montreal_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.single_mapping(read_raw(spark, root), "contributor_city", TX.repair_montreal_variants, "city")


def standardize_province(spark: SparkSession, root: str) -> DataFrame:
    return P.single_mapping(read_raw(spark, root), "contributor_province", S.standardize_province,
                            "province")


def normalize_postal_code(spark: SparkSession, root: str) -> DataFrame:
    return P.single_mapping(read_raw(spark, root), "contributor_postal_code", S.normalize_postal_code,
                            "postal_code")


def nullify_sentinels(spark: SparkSession, root: str) -> DataFrame:
    return P.value_mapping(read_raw(spark, root), SENTINEL_COLUMNS,
                           lambda c, v: S.nullify_sentinels(v), "cleaned")


def _parse_date_rule(column: str, v):
    if column == "contribution_received_date":
        v = S.fix_year_typo(v)
    return S.parse_date(v)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return P.value_mapping(read_raw(spark, root), DATE_COLUMNS, _parse_date_rule, "parsed")


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_mapping(read_raw(spark, root), AMOUNT_COLUMNS,
                           lambda c, v: S.parse_amount(v), "amount")


# --- DuckDB reference SQL ------------------------------------------------------------------------

def _union(selects) -> str:
    return "\nUNION ALL ".join(selects)


def _distinct_values_of(columns, table: str = "filing_rows", raw: str = "raw_value",
                        name: str = "column_name") -> str:
    return _union(f"SELECT DISTINCT '{c}' AS {name}, {c} AS {raw} FROM {table} WHERE {c} IS NOT NULL"
                  for c in columns)


# Column counts of the six profiled tables, as stored.
_TABLE_WIDTHS = {RAW_TABLE: 29, LANDING_TABLE: 3, CONTRIBUTIONS: 16, CONTRIBUTORS: 9,
                 RECIPIENTS: 8, EVENTS: 4}

TABLE_SHAPE_SQL = _union(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({w} AS INTEGER) AS column_count FROM {t}"
    for t, w in _TABLE_WIDTHS.items()
)

DISTINCT_VALUES_SQL = f"""
WITH d AS (
  {_union(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM filing_rows"
          for c in CATEGORICAL_COLUMNS)}
)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS cardinality FROM d
"""

BLANK_COUNTS_SQL = _union(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE coalesce(trim({c}), '') = '') AS blank_count "
    f"FROM filing_rows" for c in SOURCE_COLUMNS
)

DUPLICATE_STATS_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM filing_rows GROUP BY {', '.join(SOURCE_COLUMNS)})
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS duplicate_rows
FROM g
"""

KEY_CARDINALITY_SQL = """
SELECT count(DISTINCT recipient_id) + max(CASE WHEN recipient_id IS NULL THEN 1 ELSE 0 END)
         AS distinct_recipient_ids,
       count(DISTINCT recipient) + max(CASE WHEN recipient IS NULL THEN 1 ELSE 0 END)
         AS distinct_recipient_names
FROM filing_rows
"""

LOWEST_VALUES_SQL = f"""
WITH u AS (
  {_union(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM filing_rows" for c in DATE_COLUMNS)}
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) AS INTEGER)
         AS position
FROM u QUALIFY position <= 20
"""

NON_NUMERIC_VALUES_SQL = _union(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM filing_rows "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*-?[0-9]+\\.?[0-9]*\\s*')"
    for c in AMOUNT_COLUMNS
)

PROVINCE_COUNTS_SQL = """
SELECT contributor_province AS value, count(*) AS value_count
FROM silver_contributors GROUP BY contributor_province
"""

MONTREAL_CITY_COUNTS_SQL = """
SELECT contributor_city AS value, count(*) AS value_count
FROM filing_rows WHERE contributor_city LIKE '%MONTR%' GROUP BY contributor_city
"""

FIND_VALUES_SQL = """
SELECT DISTINCT 'electoral_district' AS column_name, electoral_district AS value
FROM filing_rows WHERE electoral_district LIKE '%Â%'
UNION ALL
SELECT DISTINCT 'political_party_of_recipient', political_party_of_recipient
FROM filing_rows WHERE political_party_of_recipient LIKE '%Bloc%' OR political_party_of_recipient LIKE '%Parti%'
"""

PARTY_SPELLING_VALUES_SQL = """
SELECT DISTINCT political_party_of_recipient AS value FROM filing_rows
WHERE political_party_of_recipient LIKE '%Bloc%' OR political_party_of_recipient LIKE '%Parti%'
"""

# (table, string columns) inspected for mojibake markers.
_ARTIFACT_COLUMNS = {
    RAW_TABLE: SOURCE_COLUMNS + ("_source_file",),
    CONTRIBUTIONS: ("contributor_key", "electoral_event_key", "form_id", "financial_report",
                    "part_number_of_return", "financial_report_part", "leadership_contestant",
                    "_source_file"),
    CONTRIBUTORS: ("contributor_key", "contributor_type", "contributor_name", "contributor_last_name",
                   "contributor_first_name", "contributor_middle_initial", "contributor_city",
                   "contributor_province", "contributor_postal_code"),
    RECIPIENTS: ("recipient_name", "recipient_last_name", "recipient_first_name",
                 "recipient_middle_initial", "political_entity", "political_party",
                 "electoral_district"),
    EVENTS: ("electoral_event_key", "electoral_event"),
}
_MARKER_LIST = "[" + ", ".join(f"'{m}'" for m in P.MOJIBAKE_MARKERS) + "]"

ENCODING_ARTIFACT_COUNTS_SQL = "SELECT table_name, column_name, marker, count(*) AS row_count FROM (\n" + _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"unnest(list_filter({_MARKER_LIST}, lambda m: contains({c}, m))) AS marker FROM {t} WHERE {c} IS NOT NULL"
    for t, cols in _ARTIFACT_COLUMNS.items() for c in cols
) + "\n) GROUP BY 1, 2, 3"

STRIP_BOM_SQL = """
SELECT DISTINCT political_entity AS raw_value,
       CASE WHEN starts_with(political_entity, 'ï»¿') THEN substr(political_entity, 4)
            WHEN starts_with(political_entity, chr(65279)) THEN substr(political_entity, 2)
            ELSE political_entity END AS political_entity
FROM filing_rows WHERE political_entity IS NOT NULL
"""

_LITERAL_REPLACED = "v"
for _old, _new in TX.GARBLED_LITERALS:
    _LITERAL_REPLACED = f"replace({_LITERAL_REPLACED}, '{_old}', '{_new}')"

REPLACE_GARBLED_LITERALS_SQL = f"""
SELECT column_name, v AS raw_value, {_LITERAL_REPLACED} AS replaced
FROM ({_distinct_values_of(LITERAL_REPAIR_COLUMNS, raw='v')})
"""

CANONICAL_PARTY_LABELS_SQL = """
SELECT recipient_id,
       CASE WHEN contains(political_party, 'Bloc') AND contains(political_party, 'cois')
              THEN 'Bloc Québécois'
            WHEN contains(political_party, 'Rhinoc') AND contains(political_party, 'Party')
              THEN 'Parti Rhinocéros Party'
            ELSE political_party END AS political_party
FROM silver_recipients
"""

_KEPT_CITIES = ", ".join("'" + c + "'" for c in TX.MONTREAL_KEEP)
MONTREAL_VARIANTS_SQL = f"""
WITH v AS (SELECT DISTINCT contributor_city AS raw_value, upper(contributor_city) AS u
           FROM filing_rows WHERE contributor_city IS NOT NULL)
SELECT raw_value,
       CASE WHEN starts_with(u, 'MONTR') AND contains(u, 'AL') AND u NOT IN ({_KEPT_CITIES})
            THEN regexp_replace(u, 'MONTR.*?AL', 'MONTRÉAL', 'g') ELSE u END AS city
FROM v
"""

_PROVINCE_CASE = "CASE " + " ".join(
    f"WHEN p IN ({', '.join(repr(s) for s in spellings)})"
    + (" OR contains(p, 'QU') OR contains(p, 'BEC')" if code == "QC" else "")
    + f" THEN '{code}'"
    for code, spellings in S.PROVINCE_ALIASES
) + " END"

STANDARDIZE_PROVINCE_SQL = f"""
WITH v AS (SELECT DISTINCT contributor_province AS raw_value FROM filing_rows
           WHERE contributor_province IS NOT NULL),
q AS (SELECT raw_value, regexp_replace(upper(trim(raw_value)), '\\.$', '') AS p FROM v)
SELECT raw_value, {_PROVINCE_CASE} AS province FROM q
"""

NORMALIZE_POSTAL_CODE_SQL = """
SELECT DISTINCT contributor_postal_code AS raw_value,
       upper(regexp_replace(contributor_postal_code, '\\s', '', 'g')) AS postal_code
FROM filing_rows WHERE contributor_postal_code IS NOT NULL
"""

NULLIFY_SENTINELS_SQL = f"""
SELECT column_name, v AS raw_value, CASE WHEN trim(v) IN ('None', '') THEN NULL ELSE v END AS cleaned
FROM ({_distinct_values_of(SENTINEL_COLUMNS, raw='v')})
"""

PARSE_DATES_SQL = f"""
WITH v AS ({_distinct_values_of(DATE_COLUMNS, raw='raw_value')}),
t AS (SELECT column_name, raw_value,
             trim(CASE WHEN column_name = 'contribution_received_date'
                       THEN regexp_replace(raw_value, '^0025-', '2025-') ELSE raw_value END) AS t
      FROM v)
SELECT column_name, raw_value,
       CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS parsed
FROM t
"""

PARSE_AMOUNTS_SQL = f"""
SELECT column_name, raw_value,
       CASE WHEN regexp_full_match(trim(raw_value), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN try_cast(trim(raw_value) AS DECIMAL(12,2)) END AS amount
FROM ({_distinct_values_of(AMOUNT_COLUMNS)})
"""
