"""Stages of the corpus pipeline on small invented rows."""

import corpus_pipeline


def test_unlabelled_documents_pass_the_language_stage(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "слова", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_rows_without_or_with_repeated_ids_are_filtered(spark, tmp_path):
    copied, leaked, other = (" ".join(f"{name}{k}" for k in range(40)) for name in ("copied", "leaked", "other"))
    rows = [(None, copied), (7, copied), (3, copied), (5, other), (5, other), (None, leaked), (None, leaked), (8, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, copied), (5, other), (None, leaked), (8, "alone")], key=str)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] or 0 for r in clean.collect()) == [0, 3, 5, 5, 7, 8]
