"""From raw documents to the shards of a training mix.

Each stage takes the documents that the one before it kept and returns documents again, with the
columns of the table; the last one adds their place in the shards. Null and empty texts, repeated
rows, null metadata and empty tables pass every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from klaxon.llm import quality
from klaxon.llm.common import text_key, written
from klaxon.llm.contamination import find_passages
from klaxon.llm.mixing import excerpt, mix_sources
from klaxon.llm.near_duplicates import near_duplicates
from klaxon.llm.queries import WORD, quality_model, weighted_sources
from klaxon.llm.sharding import hilbert_shards


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are of good quality with a probability of 0.3 or more. An empty text is scored
    like any other."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(docs, model) >= 0.3)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least id. Documents without words
    are in no group and stay."""
    found = near_duplicates(docs)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    first = found.where("component is not null").groupBy("component").agg(least.alias("first")).select("first.*", F.lit(False).alias("all"))
    wordless = found.where("component is null").select("text_key").distinct().select(F.lit(None).cast("long").alias("doc_id"), "text_key", F.lit(True).alias("all"))
    stays = first.select("doc_id", "text_key", "all").union(wordless).toDF("_id", "_key", "_all")
    rows = docs.withColumn("_text", text_key("text"))
    kept = rows.join(stays, (F.col("_text") == F.col("_key")) & (F.col("_all") | F.col("doc_id").eqNullSafe(F.col("_id"))))
    again = F.row_number().over(Window.partitionBy("_text", "doc_id").orderBy("_all"))
    return kept.withColumn("_again", again).where("_all or _again = 1").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words running of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_passages(docs, items, into="_found").where("_found.n_hit = 0").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of documents that a mix of the sources by weight takes: a row for each pass over a
    document, with the words taken in it. Documents without words are never taken."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    sizes = rows.select(F.col("_row").alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = written(sizes, "sizes")
    parts = mix_sources(sizes, written(weighted_sources(sizes), "targets"), ["doc_id", "size", "row"])
    passes = parts.groupBy(F.col("row").alias("_row"), F.col("pass").alias("_pass")).agg(F.collect_list(F.struct("start", "end")).alias("_parts"))
    taken = rows.join(passes, "_row").withColumn("text", excerpt("text", "_parts"))
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot, sorted by them, so that a file covers narrow ranges of
    source, language and size."""
    placed = hilbert_shards(docs, ["source", "lang", "n_chars"], 16, ["doc_id", "n_chars"])
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
