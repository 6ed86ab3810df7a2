"""Personal data: spans of known formats, and identifiers that only their context gives away.

E-mail and IP addresses, card and phone numbers are found by format. The words around them become
patterns, which are scored with the identifier-like words that they surround in the whole
collection: a pattern is as good as the share of its distinct fillers that are personal data, a
filler as good as its patterns together, in turns. After each turn the other patterns around good
fillers join in. Fillers of good patterns are reported as well.
Groups of digits that blanks, brackets, dots or hyphens join are one filler, and so is each long word
in them; where both are found, the longer one is reported.

Offsets are code points with an exclusive end. Null and empty texts have no spans. Repeated rows have
the same spans each; a repeated text does not make a pattern better, as fillers count once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klaxon.llm.common import written

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or an at sign, read from its start only.
LIKELY = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
#: Groups of digits that belong together, as in "650 555 0100" or "(650) 555-0100".
GROUPS = re.compile(r"""(?<![^\s"'`(\[{<:=])(?:\([0-9]++\)|[0-9]++)(?:(?:\x20-\x20|[.-]|\x20{1,2})?+(?:\([0-9]++\)|[0-9]++))+(?![\w@]|[.,:][0-9])""")
#: Characters around an identifier that its two words of context are taken from.
REACH = 60
#: Turns of scoring; the least score of a pattern and of a filler; doubt, in fillers, on any pattern.
TURNS, ENOUGH, DOUBT = 3, 0.7, 1.0


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything in a known format, by kind and start. The part of an
    address before its at sign is read backwards, so that long runs are read once."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        start = free + len(text[free : m.start()].rstrip(LOCAL))
        if start < m.start():
            found.append(("email", start, m.end()))
        free = m.end() if start < m.start() else m.start() + 1
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(x.isdigit() for x in m[0]) <= 15]


def contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns of what stands around a span: the two words before it, and one on either side."""
    before = text[max(0, start - REACH) : start].lower().split()[-2:]
    after = text[end : end + REACH].lower().split()[:1]
    two_before = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    either_side = [f"{before[-1]} _ {after[0]}"] if before and after else []
    return two_before + either_side


def likely(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of everything that looks like an identifier outside the spans `taken`, which are
    in order: words, and groups of digits."""
    starts, ends = np.array([x for x, _ in taken]), np.maximum.accumulate([x for _, x in taken]) if taken else np.zeros(0)
    found = set()
    for m in LIKELY.finditer(text):
        word = m[0].strip("\"'`.,;:!?()[]{}<>")
        start = m.start() + m[0].find(word)
        i = np.searchsorted(starts, start + len(word)) if taken else 0
        if len(word) > 4 and not (i and ends[i - 1] > start):
            found.add((start, start + len(word)))
    free = 0
    for start, end in [*taken, (len(text), len(text))]:
        if start > free:
            found.update(m.span() for m in GROUPS.finditer(text, free, start) if sum(x.isdigit() for x in m[0]) > 4)
        free = max(free, end)
    return sorted(found)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    filler = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        spans, fillers = [], []
        for text in batch["text"].to_pylist():
            own = known_formats(text) if text else []
            taken = sorted((a, b) for _, a, b in own)
            free = [(None, a, b) for a, b in likely(text or "", taken)]
            spans.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in own])
            fillers.append([{"kind": k, "start": a, "end": b, "value": text[a:b], "patterns": contexts(text, a, b)} for k, a, b in own + free])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(pa.struct(span))), pa.array(fillers, pa.list_(filler))], names=["doc_id", "known", "fillers"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`(doc_id, known, found)` for every row of `docs(doc_id, text)`: the spans of known formats by
    kind and start, and the spans that were found by context. A span is `(kind, start, end)`."""
    span = "kind:string,start:long,end:long"
    schema = f"doc_id long, known array<struct<{span}>>, fillers array<struct<{span},value:string,patterns:array<string>>>"
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_read, schema)
    read = written(read.withColumn("row", F.monotonically_increasing_id()), "spans")
    fillers = read.select("row", F.explode("fillers").alias("filler")).select("row", "filler.*")
    edges = fillers.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct()
    edges = written(edges, "edges")
    seeds = edges.where("kind is not null")
    new = seeds.select("pattern", F.col("kind").alias("of")).distinct()
    scores = seeds.select(F.col("kind").alias("of"), "value", F.lit(1.0).alias("score")).distinct()
    fills = None
    for _ in range(TURNS):
        seed = F.max(F.col("kind").eqNullSafe(F.col("of")).cast("double"))
        more = written(edges.join(new, "pattern").groupBy("pattern", "of", "value").agg(seed.alias("seed")), "graph")
        fills = fills.union(more) if fills else more
        trust = F.sum(F.coalesce("score", F.lit(0.0))) / (F.count("*") + DOUBT)
        patterns = written(fills.join(scores, ["of", "value"], "left").groupBy("pattern", "of").agg(trust.alias("trust")), "patterns")
        doubt = F.sum(F.log(1 - F.least(F.col("trust"), F.lit(0.999))))
        scores = fills.join(patterns, ["pattern", "of"]).groupBy("of", "value").agg(F.max("seed").alias("seed"), F.greatest(F.max("seed"), 1 - F.exp(doubt)).alias("score"))
        scores = written(scores, "scores")
        found = scores.where((F.col("seed") == 0) & (F.col("score") >= ENOUGH)).select("of", "value")
        new = edges.join(found, "value").select("pattern", "of").distinct().join(patterns, ["pattern", "of"], "left_anti")
    good = patterns.where(F.col("trust") >= ENOUGH)
    free = fillers.where("kind is null").select("row", "start", "end", "value", F.explode("patterns").alias("pattern"))
    best = F.row_number().over(Window.partitionBy("row", "start").orderBy(F.desc("end"), F.desc("score"), "of"))
    found = free.join(good, "pattern").join(scores.where(F.col("score") >= ENOUGH), ["of", "value"]).withColumn("best", best).where("best = 1")
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("before", before).where("before is null or before <= start")
    found = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(F.col("of").alias("kind"), "start", "end"))).alias("found"))
    return read.select("row", "doc_id", "known").join(found, "row", "left").select("doc_id", "known", F.coalesce("found", F.array().cast(f"array<struct<{span}>>")).alias("found"))
