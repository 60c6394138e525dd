"""The stages in a row over a small table."""

import corpus_pipeline


def test_pipeline(spark, tables):
    docs = spark.read.parquet(f"{tables['small']}/documents.parquet")
    out = corpus_pipeline.run(spark, tables["small"])
    assert out.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert packed and packed <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables['small']}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables["small"]).count() == 0, name
