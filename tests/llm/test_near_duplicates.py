import random

import pytest

from tripyard.llm.near_duplicates import Likeness, near_duplicate_groups


def sets_of(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def expected(rows, like):
    """Groups by comparing every two documents."""
    sets = {k: sets_of(text, like.shingle_words) for k, text in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= like.percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def family(rng, size, words, edits):
    """A text and edited copies of it, made up."""
    text = [f"w{rng.randrange(5000)}" for _ in range(words)]
    out = [" ".join(text)]
    for _ in range(size):
        copy = list(text)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"e{rng.randrange(50)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_groups_equal_those_of_comparing_all_pairs(spark, odd_docs, odd_texts, shingle_words):
    like = Likeness(shingle_words=shingle_words)
    rng = random.Random(7)
    texts = [*odd_texts, *family(rng, 60, 150, 14), *family(rng, 40, 60, 8), *family(rng, 5, 400, 60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs, like).collect()}
    assert got == expected(rows, like)


def test_rows_without_id_and_empty_tables(spark, odd_docs):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["kept"]) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, True), (1, True), (1, True)]
    assert near_duplicate_groups(docs.where("false")).count() == 0
    assert near_duplicate_groups(odd_docs).where("kept").count() == 12
