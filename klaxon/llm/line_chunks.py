"""Blocks of two or more lines that are repeated across documents.

Every line is compared together with the next one. A repeated block, however short and whatever stands
around it, is a run of such pairs that all are repeated, so the pairs find each block in its full
length. Pairs with equal hashes are compared as text, and of equal ones all but the first go: that of
the least id, and of the least place in it. A pair that overlaps the first one stays with it.

Null texts count as empty, which is one empty line. A repeated line between different ones stays, and
so do pairs of blank lines, unless nothing but blank lines is left between removed blocks. Rows with
the same id and text are treated alike; null ids come after all others, and are one id. Extra columns
are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import text_key, written


def has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def pairs(lines: Column) -> Column:
    """A hash of every line and the next one, null where both are blank."""
    n = F.size(lines) - 1
    return F.zip_with(F.slice(lines, 1, n), F.slice(lines, 2, n), lambda a, b: F.when(has_text(a) | has_text(b), F.xxhash64(a, b)))


def without(lines: str, gone: Column) -> Column:
    """An array of lines without the pairs at some places, given in order, and without stretches of
    blank lines only that they leave."""
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda x: x + 2))
    ends = F.concat(gone, F.array(F.size(lines)))
    rest = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))))
    return F.flatten(F.filter(rest, lambda x: F.exists(x, has_text)))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`(doc_id, text_key, n_removed, kept)` for every row of `docs(doc_id, text)` that loses lines:
    how many, and the text that remains."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text").where(F.contains("text", F.lit("\n")))
    owner = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    hashed = rows.select("text_key", owner.alias("owner"), F.split("text", "\n").alias("lines")).select("text_key", "owner", pairs(F.col("lines")).alias("pairs"))
    hashed = hashed.groupBy("text_key").agg(F.min("owner").alias("owner"), (F.min("owner") != F.max("owner")).alias("copied"), F.first("pairs").alias("pairs"))
    hashed = written(hashed, "pairs").select("text_key", "owner", "copied", F.posexplode("pairs").alias("place", "hash")).where("hash is not null")
    repeated = (F.count("*") > 1) | F.max("copied")
    twice = hashed.groupBy("hash").agg(repeated.alias("repeated")).where("repeated").select("hash")
    wanted = hashed.join(twice, "hash").groupBy("text_key").agg(F.first("owner").alias("owner"), F.first("copied").alias("copied"), F.collect_list(F.struct("place", "hash")).alias("pairs"))
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key")
    texts = written(texts.select("text_key", "owner", "copied", F.split("text", "\n").alias("lines"), "pairs"), "texts")

    part = F.transform("pairs", lambda x: F.struct(x["place"].alias("place"), x["hash"].alias("hash"), F.array_join(F.slice("lines", x["place"] + 1, 2), "\n").alias("part")))
    places = texts.select("text_key", "owner", "copied", F.explode(part).alias("pair")).select("text_key", "owner", "copied", "pair.*")
    equal = places.groupBy("hash", "part").agg(F.min(F.struct("owner", "text_key", "place")).alias("first"), repeated.alias("repeated")).where("repeated").select("hash", "part", "first")
    first = (F.col("text_key") == F.col("first.text_key")) & (F.col("place") < F.col("first.place") + 2)
    gone = places.join(equal, ["hash", "part"]).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("place", first.alias("first")))).alias("gone"))
    runs = {"copy": F.col("gone.place"), "original": F.filter("gone", lambda x: ~x["first"])["place"]}
    kept = texts.join(gone, "text_key").select(F.col("text_key").alias("cut_key"), "owner", F.size("lines").alias("n_lines"), *[without("lines", x).alias(k) for k, x in runs.items()])
    kept = kept.select("cut_key", "owner", *[F.struct((F.col("n_lines") - F.size(k)).alias("n_removed"), F.array_join(k, "\n").alias("kept")).alias(k) for k in runs])
    cut = rows.select("doc_id", "text_key").join(kept, F.col("text_key") == F.col("cut_key"))
    own = F.when(F.col("doc_id").eqNullSafe(F.col("owner.doc_id")), F.col("original")).otherwise(F.col("copy"))
    return cut.select("doc_id", "text_key", own.alias("own")).select("doc_id", "text_key", "own.*").where("n_removed > 0")
