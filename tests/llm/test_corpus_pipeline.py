import corpus_pipeline
from tests.llm.corpora import frame, odd_rows, prose


def test_stages_run_in_turn_over_odd_rows(spark, tmp_path):
    rows = odd_rows() + [(100 + i, prose(i, 80)) for i in range(40)] + [(200 + i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(20)]
    rows.append((300, prose(900, 100) + " " + prose(77, 30)))
    docs = frame(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1) for i in range(40)] + [(200 + i, 0) for i in range(20)],
                          "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    ids = {r.doc_id for r in docs.collect()}
    assert {6, 9, *range(100, 140)} <= ids
    assert not {7, 8, 10, 300, *range(200, 220)} & ids
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_empty_documents(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
