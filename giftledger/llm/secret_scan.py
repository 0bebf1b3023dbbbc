"""Finds credentials in every version of every file, scanning each content once.

Versions are addressed by the SHA-256 of their content. A ledger table keeps, for
every content, which rules (name and version) have seen it and what they found. A
scan looks only at pairs of content and rule that the ledger lacks, appends what it
finds, and joins the findings back to every version with that content. So copies,
renamed files and repeated runs cost nothing, and a changed rule is the only one
that runs again.

Everything here is DataFrame expressions. Spark has no function that gives the
places of all matches, so they follow from lengths: of the matches, and of the text
between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators.skew import join_weighted
from giftledger.sources.tables import append_table, read_table, scratch_folder, stage


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: Assignments to credential names, cloud access keys, and long hexadecimal numbers.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: The base rules, and keys that carry their own mark.
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_FOUND = "array<struct<start:bigint,end:bigint,rule:string>>"
_PARTS = "array<struct<rule:string,number:int,gap:bigint,size:bigint,value_size:int>>"


def _matches(text: str, rule: SecretRule, wanted: Column) -> Column:
    """Per match: the rule, its number, and the lengths of the text before it, of the match and of its group.

    An empty array where the rule isn't ``wanted`` or doesn't match.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("match"), groups.alias("value"))
    lengths = F.transform(parts, lambda x, i: F.struct(
        F.lit(rule.key).alias("rule"), i.alias("number"), F.length(x["gap"]).cast("bigint").alias("gap"),
        F.length(x["match"]).cast("bigint").alias("size"), F.length(x["value"]).alias("value_size")))
    return F.when(wanted & F.col(text).rlike(rule.pattern), lengths).otherwise(F.array().cast(_PARTS))


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Ledger rows for ``texts``: one per content, with the rules in ``missing`` and their findings."""
    parts = F.concat(*[_matches("_text", r, F.array_contains("missing", r.key)) for r in rules])
    scanned, _ = stage(texts.select("content_id", "missing", parts.alias("parts")), "scanned")
    scanned = scanned.dropDuplicates(["content_id"])
    least = F.create_map(*[F.lit(v) for r in rules for v in (r.key, r.min_length)])
    found = (scanned.select("content_id", F.inline("parts")).where("size IS NOT NULL")
             .withColumn("end", F.expr("sum(gap + size) OVER (PARTITION BY content_id, rule ORDER BY number)"))
             .where(F.col("value_size") >= least[F.col("rule")])
             .groupBy("content_id")
             .agg(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "end", "rule")).alias("found")))
    return (scanned.select("content_id", F.col("missing").alias("rules")).join(found, "content_id", "left")
            .withColumn("found", F.coalesce("found", F.array()).cast(_FOUND)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger in the Parquet folder ``path``, which is created if it doesn't exist.

    One row per content and scan: ``content_id``, the ``rules`` that ran and what they ``found``.
    """
    empty = spark.range(0).selectExpr("cast(null AS binary) AS content_id", "cast(null AS array<string>) AS rules",
                                      f"cast(null AS {_FOUND}) AS found")
    empty.write.mode("ignore").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def find_secrets(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES,
                 keys: Sequence[str] = ("path", "version"), text: str = "text") -> DataFrame:
    """Findings in every row of ``versions``, scanning only contents and rules that ``ledger`` lacks.

    Returns the ``keys`` of every row and ``found``, an array of ``start``, ``end``
    (code points, the end exclusive) and ``rule`` name, sorted by start and then in the order of
    ``rules``. NULL texts count as empty. Repeated rows and rows with a NULL key get the
    findings of their text. An empty table gives an empty result; other columns are
    ignored. The ledger grows by one append at the end of the scan, so a run that
    stops early leaves it as it was.
    """
    spark = versions.sparkSession
    rows = versions.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           F.coalesce(F.col(text), F.lit("")).alias("_text"))
    names = [f"_key{i}" for i in range(len(keys))]
    addressed = rows.select(*names, F.unhex(F.sha2("_text", 256)).alias("content_id"), F.xxhash64(*names).alias("row_id"), "_text")
    ids, _ = stage(addressed.drop("_text"), "contents")

    seen = read_ledger(spark, ledger).groupBy("content_id").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    contents = ids.groupBy("content_id").agg(F.min("row_id").alias("row_id"))
    unseen, _ = stage(contents.join(seen, "content_id", "left").withColumn("missing", missing).drop("seen")
                      .where("size(missing) > 0"), "unseen")
    if not unseen.isEmpty():
        # texts meet the list of unseen contents in a shuffle at any size; rows with one content go to different tasks
        texts = addressed.select("content_id", "row_id", "_text").join(unseen.hint("shuffle_hash"), ["content_id", "row_id"])
        append_table(_scan(texts, rules), ledger)

    order = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (r.key, i)])
    name = F.create_map(*[F.lit(v) for r in rules for v in (r.key, r.name)])
    sortable = F.transform(F.filter("found", lambda f: F.array_contains(wanted, f["rule"])), lambda f: F.struct(
        f["start"], order[f["rule"]].alias("order"), f["end"], f["rule"]))
    current = (read_ledger(spark, ledger).where("size(found) > 0").select("content_id", F.explode(sortable).alias("f"))
               .groupBy("content_id").agg(F.array_sort(F.collect_list("f")).alias("f")))
    lookup, _ = stage(ids.groupBy("content_id").agg(F.count(F.lit(1)).alias("versions")).join(current, "content_id"), "findings")
    found = F.transform(F.coalesce("f", F.array()), lambda f: F.struct(f["start"], f["end"], name[f["rule"]].alias("rule")))
    return (join_weighted(ids, lookup, ["content_id"], "versions", "left", hot_keys=2_000)
            .select(*[F.col(n).alias(k) for n, k in zip(names, keys)], found.alias("found")))


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")


def _count(rule: SecretRule) -> Column:
    return F.size(F.filter("found", lambda f: f["rule"] == rule.name)).cast("bigint").alias(f"n_{rule.name}")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents: counts of the base rules, their digest, and all spans."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = find_secrets(docs, scratch_folder(spark, "ledger"), RULES, ["doc_id"])
    base = F.filter("found", lambda f: f["rule"].isin(*[r.name for r in BASE_RULES]))
    return found.select("doc_id", *map(_count, BASE_RULES), F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans"))
