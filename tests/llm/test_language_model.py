"""Language scores against counts in plain Python, on texts made up for the tests."""

import math
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm.language_model import _grams, score_documents, vocabulary_size


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x08\x0E-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]+", text)


@pytest.mark.parametrize("least_blocks, block_bytes", [(8, 1 << 20), (2, 1 << 20), (1, 2000)])
def test_scores_equal_those_of_plain_counts(spark, odd_texts, least_blocks, block_bytes):
    texts = [*odd_texts, *(f"Red fox {k % 7}, red FOX runs... {k % 5} été" for k in range(40)), "red fox", "red fox", "!!", "a"]
    rows = [(k if k != 3 else None, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("good", F.lit("an unrelated column"))
    good = spark.createDataFrame([(k,) for k in [*range(0, len(rows), 3), 6, None, 10**6]], "doc_id long")
    n_blocks = max(sum(len((t or "").encode()) for t in texts) // block_bytes + 1, least_blocks)
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    block = {(r[0], r[1]): r[2] for r in docs.select("doc_id", "text", F.pmod(place, F.lit(n_blocks))).collect()}
    vocabulary = vocabulary_size(docs)
    assert vocabulary == pytest.approx(len({w for t in texts for w in words(t)}), rel=0.03)

    want = []
    for doc_id, text in rows:
        own = words(text)
        others = [(i is not None and i % 3 == 0, words(t)) for i, t in rows if block[i, t] != block[doc_id, text]]
        losses = []
        size = sum(len(t) for g, t in others if g)
        for model in (True, False):
            counted = [t for g, t in others if g or not model]
            single = Counter(w for t in counted for w in t) + Counter({"": sum(map(bool, counted))})
            double = Counter(p for t in counted for p in zip(["", *t], t, strict=False))
            scale = size / max(sum(map(len, counted)), 1)
            alone = {w: (single[w] * scale + 1) / (size + vocabulary) for w in own}
            pairs = zip(["", *own], own, strict=False)
            losses.append(-sum(math.log((double[a, b] * scale + 100 * alone[b]) / (single[a] * scale + 100)) for a, b in pairs) / max(len(own), 1))
        want.append((-1 if doc_id is None else doc_id, len(own), *(losses if own else (-1, -1)), losses[1] - losses[0]))
    found = score_documents(docs, good, least_blocks=least_blocks, block_bytes=block_bytes).fillna(-1).collect()
    assert len(found) == len(want)
    for got, expected in zip(sorted(found), sorted(want), strict=True):
        assert tuple(got) == pytest.approx(expected, abs=1e-9)


def test_texts_in_the_target_score_like_others(spark):
    bad = lambda k: k % 4 == 0
    rows = [(k, " ".join(f"{'junk' if bad(k) else 'fine'}{(k * 31 + i * i) % 50} and" for i in range(40))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, docs.where("doc_id % 4 > 0 and doc_id < 200")).collect()}
    mean = lambda ids: sum(scores[k] for k in ids) / len(ids)
    trained, held_out, junk = ([k for k in range(400) if bad(k) == b and (b or (k < 200) == t)] for b, t in ((False, True), (False, False), (True, True)))
    assert abs(mean(trained) - mean(held_out)) < 0.05 * (mean(held_out) - mean(junk))
    assert min(scores[k] for k in trained + held_out) > max(scores[k] for k in junk)


def test_tables_without_rows_or_target(spark, odd_docs, odd_texts):
    assert score_documents(odd_docs.where("false"), odd_docs).count() == 0
    found = score_documents(odd_docs, odd_docs.where("false"))
    assert found.count() == len(odd_texts) and found.where("score != 0").count() == 0


def test_a_block_takes_little_memory():
    texts = pa.array([" ".join(f"w{(k * 7919 + i * i) % 90_001}" for i in range(400)) for k in range(2500)])
    tracemalloc.start()
    try:
        _grams(texts)
        assert tracemalloc.get_traced_memory()[1] < 16 * texts.nbytes
    finally:
        tracemalloc.stop()
