"""Stages of the corpus pipeline on rows that repeat an id or have none."""

import corpus_pipeline


def test_rows_go_one_by_one(spark, tmp_path):
    # The texts are made up for the test.
    copied, clean, leaked = "one two three four five six seven", "a clean text of some other words", "what is the name of the red planet"
    rows = [(4, copied), (4, copied), (None, copied), (4, clean), (None, leaked), (5, leaked), (5, "nothing to see in this one"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS row_no")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)
    assert kept(corpus_pipeline.drop_near_copies) == sorted([rows[i] for i in (0, 3, 5, 6, 7, 8)], key=str)
    assert kept(corpus_pipeline.drop_leaks) == sorted([rows[i] for i in (0, 1, 2, 3, 6, 7, 8)], key=str)
