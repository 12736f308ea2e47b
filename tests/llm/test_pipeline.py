import numpy as np

import corpus_pipeline
from tessera.sources.tables import read_table


def test_stages_on_the_documents_table(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality"] < kept["toxicity"]
    assert kept["near duplicates"] < kept["quality"]
    assert kept["mixing"] <= kept["near duplicates"]
    good = {r.doc_id for r in read_table(spark, sf001, "labels").where("quality = 1 and toxic = 0").collect()}
    assert len(good & kept["quality"]) >= 0.9 * len(good)
    row = corpus_pipeline.encode(spark, docs, sf001).orderBy("doc_id").first()
    assert len(np.frombuffer(row.ids, "<u4")) == row.n_tokens > 0
