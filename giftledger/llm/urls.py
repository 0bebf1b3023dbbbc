"""Allow and block rules for web addresses, indexed by their rarest literal token.

A rule names a host and the beginning of a path. Each rule is filed under the
one of its literal tokens that the fewest addresses contain. An address then
looks up its own tokens, which gives the few rules that can apply, and only the
regular expressions of these run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[^./]+"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern:
        end = "" if self.path else r"(?=/|\Z)"
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}{end}", re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every matching address contains whole; the last of the path may go on there."""
        whole = self.path if self.path.endswith(("/", ".")) else re.sub(rf"{_TOKEN}$", "", self.path)
        return set(re.findall(_TOKEN, self.host)) | set(re.findall(_TOKEN, whole))


PAGE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def split_url(url: str = "url") -> tuple:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many rows each of the given tokens occurs."""
    found = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_TOKEN})")))
    wanted = addresses.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    rows = addresses.select(F.explode(found).alias("token")).join(F.broadcast(wanted), "token", "left_semi")
    return dict(map(tuple, rows.groupBy("token").count().collect()))


def index_rules(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token, the longest first; rules without a token are under the empty one."""
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name, r.verdict)):
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    Of all rules that fit, the longest decides (of two equal ones the one that
    allows). Where none fits, ``rule`` is NULL and the verdict is ``default``. A
    NULL url or one without ``://`` has an empty host and path, which no rule
    fits. The result has the columns ``page_id``, ``host``, ``path``, ``rule``
    and ``verdict``; repeated rows are judged alike.
    """
    host, path = split_url()
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = list(rules)
    index = index_rules(rules, token_counts(addresses, set().union(*(r.tokens() for r in rules))) if rules else {})
    patterns = {rule: rule.pattern() for rule in rules}
    token = re.compile(_TOKEN)

    def decide(address: str) -> Rule | None:
        tokens = {"", *token.findall(address)}
        candidates = [r for t in tokens if t in index for r in index[t]]
        fitting = [r for r in candidates if patterns[r].match(address)]
        return min(fitting, key=lambda r: (-len(r.name), r.name, r.verdict), default=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            found = [decide(h + p) if h else None for h, p in zip(hosts, paths)]
            yield pa.record_batch([*batch.columns, pa.array([r and r.name for r in found], pa.string()),
                                   pa.array([r.verdict if r else default for r in found], pa.string())],
                                  [*batch.schema.names, "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return addresses.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address under the page rules."""
    return judge_urls(read_table(spark, sf_dir, "pages", ["page_id", "url"]), PAGE_RULES)
