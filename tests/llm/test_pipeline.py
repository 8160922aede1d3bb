import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, make_docs, sentence, tmp_path):
    rng = random.Random(9)
    clean = [sentence(rng, 150, 5_000) for _ in range(30)]
    shared = sentence(rng, 70, 5_000)
    texts = [*clean, clean[0], clean[1] + " end", f"{clean[2]} {shared}", f"{sentence(rng, 90, 5_000)} {shared}", "too short", None]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id: row.text for row in docs.collect()})
    assert set(kept[0]) == set(range(34))
    assert set(kept[1]) == set(range(30)) | {32, 33}
    assert {i: kept[2][i] for i in range(30)} == dict(enumerate(clean))
    assert shared not in kept[2][33]
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.filter("n_tokens > 0").count() == encoded.count() > 0
