"""The corpus pipeline: every stage in order, on documents with nulls and copies."""

import corpus_pipeline
from kpiwatch.llm import jobs
from kpiwatch.session import cut_lineage
from tests.conftest import sf_dir


def test_stages_in_order(spark):
    data = sf_dir("odd")
    docs = jobs.read(spark, data, "documents")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, cut_lineage(stage(spark, docs, data), f"test-{name}")
        left[name] = docs.count()
        if name != "encode":
            assert docs.columns == columns
            assert docs.exceptAll(before).count() == 0 or name == "mix"
            assert docs.join(before, "doc_id", "left_anti").where("doc_id IS NOT NULL").count() == 0
    assert left["quality"] >= left["exact_dedup"] >= left["near_dedup"] > 0
    assert left["encode"] == left["mix"] > 0 and docs.where("n_tokens > 0").count() > 0


def test_no_documents(spark):
    docs = jobs.read(spark, sf_dir("odd"), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir("odd")), "test-empty")
        assert docs.count() == 0
