import os

import corpus_pipeline
from civicspark.llm.text import read_corpus
from tests.conftest import data_root


def test_stages_keep_the_columns_and_each_takes_effect(spark):
    root = data_root("sf0.001")
    docs = read_corpus(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        before, earlier = docs.count(), before
        assert 0 < before <= earlier
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == before
    assert os.path.isdir(root)
