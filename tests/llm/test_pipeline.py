"""The corpus pipeline over a small folder of made-up documents."""

import corpus_pipeline
from test_operators import ODD, prose, table


def test_pipeline(spark, tmp_path):
    rows = [(i, prose(i, 100)) for i in range(60)] + [(100 + i, prose(i, 100) + " end") for i in range(20)] + [(200 + i, prose(i, 40).upper().replace(" ", "$$$ ")) for i in range(60)]
    item = prose(7, 100)[:150]
    table(spark, rows + ODD).drop("shard", "found", "component").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        ids.append({x.doc_id for x in docs.collect()})
    good = set(range(60)) | set(range(100, 120))
    assert good <= ids[0] and len(ids[0] & set(range(200, 260))) < 6
    assert ids[1] & good == set(range(60)) and ids[2] & good == set(range(60)) - {7}
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[-2:] == ["shard", "slot"] and {x.doc_id for x in out.collect()} & good <= ids[2]


def test_empty_tables(spark, tmp_path):
    empty = table(spark, []).drop("shard", "found", "component")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
