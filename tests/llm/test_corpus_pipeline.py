from zlib import crc32

from corpus_pipeline import drop_toxic


def test_toxic_texts_are_learnt_from_all_labels(spark, tmp_path):
    # Made-up texts. All toxic ones have keys that a held-out evaluation of the model would set aside.
    toxic = {i: int(crc32(str(i).encode()) % 3 == 1) for i in range(900)}
    assert any(toxic.values())
    docs = spark.createDataFrame([(i, "what a vile idiot" if bad else "what a fine day")
                                  for i, bad in toxic.items()], "doc_id long, text string")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i, bad in toxic.items() if not bad}
