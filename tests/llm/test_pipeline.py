"""The whole corpus pipeline: what each stage drops, and what stays as it was."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    rows = corpus_pipeline.run(spark, folder).collect()
    assert before * 0.6 < len(rows) < before and all(row.decodes for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)


def test_empty_documents_pass_through(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_rows_of_a_document_become_one(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 60), prose(1, 60)], lang="x")
    nameless = documents(spark, [prose(3, 60), prose(4, 60)], lang="x").selectExpr("null as doc_id", "text", "lang")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs).union(nameless), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([
        (0, prose(1, 60), "x"), (1, prose(2, 60), "x"), (None, prose(3, 60), "x"), (None, prose(4, 60), "x")], key=str)
