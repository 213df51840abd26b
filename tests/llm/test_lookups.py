"""Rows kept or dropped by a list of ids, and what staged tables leave behind."""

import os
import random
from pathlib import Path

import corpus_pipeline
from gmvkit.llm import lookups, near_duplicates
from gmvkit.llm.tables import settled, staged
from gmvkit.session import checkpoint_root, local_path


def _folders(spark) -> set[str]:
    root = f"{local_path(checkpoint_root(spark))}/gmvkit"
    return set(os.listdir(root)) if os.path.exists(root) else set()


def test_listed_rows_are_told_apart_even_in_a_full_bit_map(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 300 if k else None, f"text {k}") for k in range(600)], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in [None, *range(0, 900, 3), 6]], "doc_id long")
    listed = sorted(k for k in range(1, 600) if k % 300 % 3 == 0)
    for longs in (lookups.MAP_LONGS, 1):
        monkeypatch.setattr(lookups, "MAP_LONGS", longs)
        among, without = (f(rows, ids, "doc_id") for f in (lookups.rows_among, lookups.rows_without))
        assert among.columns == without.columns == rows.columns
        assert sorted(int(r["text"][5:]) for r in among.collect()) == listed
        assert sorted(int(r["text"][5:]) for r in without.collect()) == sorted(set(range(600)) - set(listed))


def test_only_the_result_of_settled_tables_stays(spark):
    before = _folders(spark)
    result = settled(lambda: staged(settled(lambda: staged(spark.range(5), "first"), "second"), "third").where("id > 2"), "last")
    assert sorted(r["id"] for r in result.collect()) == [3, 4]
    assert [x.split("-")[0] for x in _folders(spark) - before] == ["last"]


def test_filtering_stages_store_texts_once_at_most(spark, tmp_path):
    copied, leaked = (" ".join(f"{name}{k}" for k in range(40)) for name in ("copied", "leaked"))
    docs = spark.createDataFrame([(1, copied), (2, copied + " more"), (3, leaked), (4, "alone")], "doc_id long, text string")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = _folders(spark)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    between = _folders(spark)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 2, 4]
    assert sorted(x.split("-")[0] for x in between - before) == ["copies", "groups", "numbered"]
    assert [x.split("-")[0] for x in _folders(spark) - between] == ["leaks"]


def test_near_duplicates_store_each_sketch_once(spark, monkeypatch):
    chosen, written = random.Random(8), []
    texts = [[str(chosen.randrange(10_000)) for _ in range(50)] for _ in range(2000)]
    texts += [[*words, "more"] for words in texts[:20]] + texts[20:40]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")

    def measured(df, purpose):
        before = _folders(spark)
        table = staged(df, purpose)
        new, = _folders(spark) - before
        files = Path(local_path(checkpoint_root(spark)), "gmvkit", new).glob("*.parquet")
        written.append((purpose, sum(f.stat().st_size for f in files)))
        return table

    monkeypatch.setattr(near_duplicates, "staged", measured)
    groups = near_duplicates.near_duplicate_groups(docs, width=2).where("doc_id != component_id").collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {2000 + k: k for k in range(40)}
    assert written[0][0] == "sketches"
    assert sum(size for _, size in written[1:]) < 0.5 * written[0][1], written
