"""The corpus pipeline as a whole: what each stage keeps, also of a table without rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from costspark.llm.frames import documents


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    known = documents(spark, sf0001)
    assert 0 < found.count() <= known.count()
    assert found.join(known, "doc_id", "left_anti").count() == 0
    assert {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"} <= set(found.columns) and "text" not in found.columns


def test_no_documents_pass_all_stages(spark, sf0001):
    docs = documents(spark, sf0001).where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0, name
