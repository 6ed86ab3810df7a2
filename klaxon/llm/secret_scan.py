"""Secrets in all versions of all files, scanned once per content and rule.

Every version is addressed by the digest of its text, a blob. A ledger holds which versions of which
rules have read a blob and what they found. A scan reads only blobs with rules that are not in the
ledger, and findings are joined back to every path with that content.

Null texts count as empty. Repeated rows are separate paths with the same findings. Empty tables give
empty results; extra columns are ignored."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klaxon.llm.common import written


class Rule(NamedTuple):
    """A pattern whose matches count if the given group of it has `least` characters or more. A
    changed rule gets a new version, so that all blobs are read again for it."""

    name: str
    version: int
    pattern: str
    group: int
    least: int


RULES = [
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18),
    # Runs of hexadecimal digits are maximal, so shorter ones can be left out of the search.
    Rule("hex", 1, "[0-9a-f]{16,}", 0, 16),
]
FINDINGS = "array<struct<start:int,end:int,rule:string,version:int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDINGS}"


def blob(text: str) -> Column:
    """The content address of a text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _matches(rule: Rule) -> Column:
    """Of every match of a rule in `text`: the characters since the match before, its own, and those
    of the group that counts."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    sizes = F.transform(
        F.filter(found, lambda x: x["match"].isNotNull()),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"), F.length(x["value"]).alias("value")),
    )
    return F.when(F.col("text").rlike(rule.pattern), sizes)


def scan_unseen(history: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """New rows for the ledger, one for each distinct text of `history(text)` that some rule has not
    read yet: its blob, the rules that now have (name and version), and the findings, in code points
    with an exclusive end."""
    names = F.array(*[F.lit(f"{x.name}:{x.version}") for x in rules])
    texts = history.select(blob("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.groupBy("blob").agg(F.first("text").alias("text")).withColumn("rules", names)
    if ledger is not None:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        texts = texts.join(seen, "blob", "left").withColumn("rules", F.array_except("rules", F.coalesce("seen", F.array().cast("array<string>"))))
        texts = texts.where(F.size("rules") > 0)
    hits = F.filter(
        F.array(
            *[
                F.struct(F.lit(x.name).alias("rule"), F.lit(x.version).alias("version"), F.lit(x.least).alias("least"), F.when(F.array_contains("rules", f"{x.name}:{x.version}"), _matches(x)).alias("matches"))
                for x in rules
            ]
        ),
        lambda x: x["matches"].isNotNull(),
    )
    read = written(texts.select("blob", "rules", hits.alias("hits")), "blobs")
    each = read.select("blob", F.explode("hits").alias("hit")).select("blob", "hit.rule", "hit.version", "hit.least", F.posexplode("hit.matches").alias("place", "match"))
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(Window.partitionBy("blob", "rule").orderBy("place")).cast("int")
    spans = each.withColumn("end", end).where("match.value >= least")
    finding = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end", "rule", "version")
    found = spans.groupBy("blob").agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    none = F.array().cast(FINDINGS)
    return read.select("blob", "rules").join(found, "blob", "left").withColumn("findings", F.coalesce("findings", none))


def findings_by_path(history: DataFrame, ledger: DataFrame, path: str, rules: list[Rule] = RULES) -> DataFrame:
    """`(path, blob, findings)` for every row of `history(path, text)`: what the ledger holds on its
    content from these versions of the rules. Findings of replaced or dropped rules stay in the ledger
    only."""
    current = F.array(*[F.lit(f"{x.name}:{x.version}") for x in rules])
    valid = ledger.select("blob", F.filter("findings", lambda x: F.array_contains(current, F.concat_ws(":", x["rule"], x["version"]))).alias("findings"))
    known = valid.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    return history.select(path, blob("text").alias("blob")).join(known, "blob", "left").select(path, "blob", "findings")
