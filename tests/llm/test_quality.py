"""Line-based quality: probabilities against all labellings, and accuracy on texts held out. All texts are made up."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripyard.llm import quality as Q


def random_model(seed):
    rng = np.random.default_rng(seed)
    return Q.QualityModel(rng.normal(size=3 * Q.LOOKS * (Q.BINS + 1)), rng.normal(size=(2, 2)), rng.normal(size=2))


def test_probabilities_equal_summing_over_all_labellings():
    model = random_model(1)
    texts = pa.array(["one\nTWO\n\nfour 4 4", "", None, "a\nb", "$$$ ###"])
    for first_lines, _, codes in Q.line_looks(texts):
        lines, pairs = Q._chances(model, first_lines, codes)
        assert list(np.diff(first_lines)) == [4, 1, 1, 2, 1]
        for a, b in zip(first_lines[:-1], first_lines[1:]):
            weight = model.looks[codes[a:b]].sum(axis=1)
            expected, steps, total = np.zeros((2, b - a)), np.zeros((2, 2, b - a)), 0
            for kinds in itertools.product((0, 1), repeat=b - a):
                score = model.start[kinds[0]] + sum(w * (k - 0.5) for w, k in zip(weight, kinds))
                p = np.exp(score + sum(model.steps[x, y] for x, y in zip(kinds, kinds[1:])))
                total += p
                expected[kinds, range(b - a)] += p
                steps[kinds[:-1], kinds[1:], range(1, b - a)] += p
            assert np.allclose(lines[:, a:b], expected / total)
            assert np.allclose(pairs[:, :, a + 1 : b], steps[:, :, 1:] / total)


def made_up_text(rng, good):
    words = ["river", "stone", "carries", "light", "over", "the", "quiet", "field"]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 12))) + "." for _ in range(rng.randint(1, 6))]
    if not good:
        junk = rng.choice([lambda: "BUY!! NOW!! " * 12, lambda: "click | here | " * 10, lambda: "same " * 40])
        lines[rng.randrange(len(lines)) :] = [junk()]
    return "\n".join(lines)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(k, made_up_text(rng, k % 4 > 0), int(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality long")
    model = Q.fit_quality(docs, docs.where("doc_id < 250").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 250").select("quality", Q.quality(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] > 0.5) == (r["quality"] == 1) for r in scored]) > 0.97


def test_a_bad_line_is_found_in_a_good_text(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(k, made_up_text(rng, k % 3 > 0), int(k % 3 > 0)) for k in range(300)], "doc_id long, text string, quality long")
    model = Q.fit_quality(docs, docs.select("doc_id", "quality"))
    good = "the river carries light over the quiet field.\n" * 3
    text = spark.createDataFrame([(good + "BUY!! NOW!! " * 12 + "\n" + good.strip(),)], "text string")
    lines = text.select(Q.good_lines(F.col("text"), model)).first()[0]
    assert len(lines) == 7 and lines[3] == min(lines) and lines[3] < 0.5 < np.mean(lines)


def test_odd_texts_and_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, None), (None, 0), (9, 0), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality > 5")):
        model = Q.fit_quality(odd_docs, known)
        scores = [r[0] for r in odd_docs.select(Q.quality(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores)
    assert np.allclose(scores, 0.5)
    assert odd_docs.limit(0).select(Q.quality(F.col("text"), model)).collect() == []
