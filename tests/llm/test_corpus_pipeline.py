import os

import numpy as np

import corpus_pipeline
from wicketry.llm.packing import END_OF_TEXT, WordTokenizer
from wicketry.llm.tables import read_table


def test_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.packing(spark, docs, folder).toPandas()
    assert packed["doc_id"].nunique() == docs.count()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    ids = {doc: np.concatenate(own["ids"].tolist()) for doc, own in packed.sort_values("piece").groupby("doc_id")}
    for doc, text in docs.select("doc_id", "text").collect():
        assert ids[doc].tolist() == [*np.frombuffer(tokenizer.encode(text), np.uint32).tolist(), END_OF_TEXT]
