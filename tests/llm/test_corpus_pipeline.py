"""Stages of the training corpus on texts and labels made up for the tests."""

from corpus_pipeline import drop_toxic


def test_toxic_texts_are_told_by_all_labels(spark, tmp_path):
    words = [f"q{a}{b}" for a in "bcdfg" for b in "hjklmnprst"]
    rows = [(k, f"day{k} {words[k // 100 % 50] if k % 100 == 0 else 'calm'}", int(k % 100 == 0)) for k in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs.drop("text").write.parquet(str(tmp_path / "labels.parquet"))
    left = drop_toxic(spark, docs.drop("toxic"), str(tmp_path))
    assert left.join(docs.where("toxic = 1").select("doc_id"), "doc_id").count() == 0
    assert left.count() == docs.where("toxic = 0").count()
