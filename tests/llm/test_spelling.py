"""Spelling variants against a comparison of all words with each other. All words are made up."""

import random

import pytest

from tripyard.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n):
    """Words that share many grams, with edits of some of them."""
    rng = random.Random(5)
    words = {"".join(rng.choice(["ab", "ba", "aab", "é", "c"]) for _ in range(rng.randint(4, 7))) + "tail" for _ in range(n)}
    for word in sorted(words)[::2]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]}
    return sorted(w for w in words if len(w) > spelling.LONGEST_GRAM)


def test_equals_comparing_all_words(spark):
    rng = random.Random(7)
    counts = {w: rng.choice([5, 6, 30, 160, 900]) for w in made_up_words(250)} | {"lonely" * 40: 7}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, near long")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(got) == len(counts) and set(got) == expected
    assert any(f and r != f for _, f, r, *_ in got)


def test_telling_grams_of_near_words_meet():
    """Whatever grams are frequent, an edit leaves one telling gram of each word at the same distance from start or end."""
    rng = random.Random(11)
    words = made_up_words(60)
    grams = sorted({w[i : i + k] for w in words for k in (2, 3, 4) for i in range(len(w) - k + 1)})
    for share in (0, 0.3, 1):
        frequent = {g: rng.randint(1, 9) for g in grams if rng.random() < share}
        found = {w: set(spelling.telling_grams(w, frequent)) for w in words}
        for a in words:
            for b in words:
                if one_edit(a, b):
                    later = {(place + len(b) - len(a), gram) for place, gram in found[a]}
                    assert (found[a] | later) & found[b], (a, b)


def test_words_of_odd_texts(spark, odd_docs):
    words = [tuple(r) for r in spelling.word_runs(odd_docs, 4).where("doc_id in (0, 1, 7, 11, 13)").collect()]
    assert sorted(words) == [(11, "cödé"), (13, "x" * 5000)]
    assert spelling.word_runs(spark.createDataFrame([(1, "ÄBCDEF abcdefg_Ghijkl1")], "doc_id long, text string")).collect() == [
        (1, "Äbcdef"),
        (1, "abcdefg"),
        (1, "ghijkl"),
    ]


def test_no_words_and_wrong_ratio(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(none, times=1)
