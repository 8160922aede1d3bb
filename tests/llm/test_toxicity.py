from pyspark.sql import functions as F

from tagpulse.llm.tables import fold
from tagpulse.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    rows = score_toxicity(docs.filter(held_out), docs.filter(~held_out), labels).join(labels, "doc_id").collect()
    caught = [row.predicted for row in rows if row.toxic == 1]
    accused = [row.predicted for row in rows if row.toxic == 0]
    assert sum(caught) / len(caught) > 0.8
    assert sum(accused) / len(accused) < 0.03


def test_odd_rows(spark, odd_docs, no_docs):
    for rows in ([], [(1, 0), (5, 1), (6, None)], [(2, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        scored = score_toxicity(odd_docs, odd_docs, labels)
        assert scored.filter("score between 0 and 1").count() == odd_docs.count()
        assert score_toxicity(no_docs, no_docs, labels).count() == 0
