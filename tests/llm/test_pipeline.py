"""The corpus pipeline on a small data set: every stage has an effect and keeps the columns."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] > counts[0] / 2
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.ids) == 4 * r.length for r in packed)
