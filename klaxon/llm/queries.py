"""Jobs over the tables `documents`, `labels`, `benchmark`, `embeddings` and `pages` of a folder: one function of the session
and the folder for each operator, with its results as ids, counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from klaxon.llm import quality, whitening
from klaxon.llm.common import fixed_point, text_key, written
from klaxon.llm.contamination import find_passages
from klaxon.llm.line_chunks import remove_repeated_chunks
from klaxon.llm.mixing import mix_sources, source_targets
from klaxon.llm.near_duplicates import near_duplicates
from klaxon.llm.page_text import page_text
from klaxon.llm.personal_data import KINDS, find_personal_data
from klaxon.llm.repeated_passages import remove_repeated_passages
from klaxon.llm.secret_scan import RULES, findings_by_path, scan_unseen
from klaxon.llm.sharding import hilbert_shards

#: A word of the size counts: anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: Column | str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns)


def held_out() -> Column:
    """Whether a document belongs to the fifth that no label is learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame):
    """The quality model of the labelled documents that are not held out."""
    return quality.train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality; 0.3 and more counts as good."""
    docs = documents(spark, folder, "text")
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def weighted_sources(docs: DataFrame) -> DataFrame:
    """`(source, total, weight, target)`: sources in code point order, null last, weigh 1, 2, 3, 1, ..."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    totals = docs.groupBy("source").agg(F.sum("size").alias("total"))
    return source_targets(totals.withColumn("weight", (place - 1) % 3 + 1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = documents(spark, folder, "source", size.alias("size"), F.crc32("text").alias("text_crc32"))
    docs = written(docs.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = written(weighted_sources(docs), "targets")
    taken = mix_sources(docs, targets, ["doc_id", "size", "text_crc32"]).groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    sources = targets.select(F.col("source").alias("of"), F.col("total").alias("source_size"), "target")
    all_rows = docs.join(taken, "row", "left").join(sources, F.col("source").eqNullSafe(F.col("of")))
    return all_rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.85 or more in shingles of three words; the one with the
    least id of each group is kept."""
    found = near_duplicates(documents(spark, folder, "text"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more words running of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_passages(documents(spark, folder, "text"), items)
    digest = F.sha2(F.array_join("found.items", ","), 256)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur twice."""
    docs = documents(spark, folder, F.coalesce("text", F.lit("")).alias("text"))
    cut = remove_repeated_passages(docs).select(
        F.col("text_key").alias("cut_key"), F.octet_length("kept").cast("long").alias("n_kept"), F.size("spans").cast("long").alias("runs"), F.sha2("kept", 256).alias("kept_digest")
    )
    whole = docs.select("doc_id", text_key("text").alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
    return whole.join(cut, F.col("text_key") == F.col("cut_key"), "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_digest", "digest").alias("kept_sha256"),
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal row counts, close in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder, "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(docs, ["source", "lang", "size"], 16, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def joined_spans(spans: str) -> Column:
    """`kind:start:end` of spans, comma-joined, by kind in the order of KINDS and start."""
    kinds = F.array(*[F.lit(x) for x in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(F.array_position(kinds, x["kind"]).alias("place"), x["start"], x["end"], x["kind"])))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in each document, by format and by context."""
    found = find_personal_data(documents(spark, folder, "text")).withColumn("all", F.concat("known", "found"))
    counts = [F.size(F.filter("known.kind", lambda x: x == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans("known"), 256).alias("base_sha256"), joined_spans("all").alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in each document, from a first scan of all contents."""
    docs = documents(spark, folder, "text")
    found = findings_by_path(docs, written(scan_unseen(docs), "ledger"), "doc_id")
    kinds = F.array(*[F.lit(x.name) for x in RULES])
    ordered = F.array_sort(F.transform("findings", lambda x: F.struct(x["start"], F.array_position(kinds, x["rule"]).alias("kind"), x["end"], x["rule"])))
    spans = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    counts = [F.size(F.filter("findings.rule", lambda x: x == k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.withColumn("spans", spans).select("doc_id", *counts, F.sha2("spans", 256).alias("base_sha256"), "spans")


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without blocks of lines that an earlier one has."""
    docs = documents(spark, folder, F.coalesce("text", F.lit("")).alias("text"))
    cut = remove_repeated_chunks(docs).distinct().select(
        F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), F.col("n_removed").cast("long").alias("n_gone"), F.sha2("kept", 256).alias("kept_digest")
    )
    lines = F.size(F.split("text", "\n")).cast("long")
    whole = docs.select("doc_id", text_key("text").alias("text_key"), lines.alias("n_lines"), F.sha2("text", 256).alias("digest"))
    joined = whole.join(cut, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left")
    return joined.select("doc_id", "n_lines", F.coalesce("n_gone", F.lit(0)).alias("n_removed"), F.coalesce("kept_digest", "digest").alias("kept_sha256"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of each embedding, one a row, with how much of all variance
    each explains and how far the whitened covariance is from the identity."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", fixed_point("embedding", 64, 1_000_000).alias("x"))
    vectors = written(vectors.where("x is not null"), "vectors")
    vectors = vectors.where(F.size("x") == whitening.common_length(vectors, "x"))
    model = whitening.fit(vectors, "x", 32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v)) for v in model.explained])
    rows = whitening.whiten(vectors, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, "x", model)).alias("identity_error"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return page_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
