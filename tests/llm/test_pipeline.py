"""The corpus pipeline on invented documents."""

import corpus_pipeline
from kpiflow.llm.domain_mixing import repeat_documents


def test_stages_keep_one_of_each_group_and_all_columns(spark, tmp_path):
    rows = [(i, " ".join(f"word{(i * 31 + k * k) % 500}" for k in range(50)), "en" if i % 2 else "de", "s", 1) for i in range(60)]
    rows += [(100 + i, rows[i][1], rows[i][2], None, None) for i in range(20)] + [(200, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert ids >= set(range(60)) and not ids & set(range(100, 120))
    assert {"lang", "source", "n_chars", "ids"} <= set(result.columns)


def test_documents_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_similar_documents(spark, docs, "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1]
    copies = spark.createDataFrame([(None, 3), (1, 2), (2, 0)], "doc_id long, copies int")
    assert sorted(r["doc_id"] or 0 for r in repeat_documents(docs, copies).collect()) == [0, 0, 1, 1]
