import hashlib
from collections import defaultdict

from tripyard.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups


def test_groups_by_text(spark, odd_texts):
    texts = odd_texts + ["hot"] * 500 + [f"rare {k // 2}" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    want = {
        (k, max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids
    }
    for frequent in (1, 1000):
        assert {tuple(r) for r in exact_duplicate_groups(docs, frequent).collect()} == want


def test_one_of_tied_rows_stays(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, "b", "y"), (None, "b", "y"), (2, "c", "z"), (2, "d", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lost_id string")
    assert exact_duplicate_groups(docs).where("kept").count() == 4
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == ["a", "b", "c", "d"]
    assert drop_exact_duplicates(docs.where("false")).count() == 0
