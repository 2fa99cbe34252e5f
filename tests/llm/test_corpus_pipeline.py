from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages_keep_columns_and_the_right_documents(spark, tmp_path):
    """The personal data in here is made up."""
    item = prose(800, 40)
    texts = [t[1] if isinstance(t, tuple) else t for t in ODD_TEXTS] + [
        prose(801, 90), prose(801, 90) + " more", item + " " + prose(802, 60), prose(803, 70) + " call +1 (301) 555-0346"]
    bench = spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, texts)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents(spark, []).columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[6, 7, 8, 11, 12, 14, 15, 16, 17], [6, 8, 12, 14, 16, 17], [6, 8, 12, 14, 17], [6, 8, 12, 14, 17]]
    assert "555-0346" not in docs.filter("doc_id = 17").first().text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[-1])


def test_run_over_an_empty_table(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
