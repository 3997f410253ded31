import pyarrow as pa

from tripyard.llm import word_hashes
from tripyard.llm.word_hashes import WHITE_SPACE, hash_runs, hash_words, text_bytes


def check(texts):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    hashes, firsts, parts = hash_words(data, offsets, WHITE_SPACE, (2,))
    seen = {}
    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        assert len(words) == firsts[k + 1] - firsts[k]
        for word, value, part in zip(words, hashes[firsts[k] :], parts[2][firsts[k] :], strict=False):
            assert seen.setdefault(word, value) == value
            assert (part == 0) == (len(word) < 2)
            assert len(word) < 2 or seen.setdefault((word[:2],), part) == part
    assert len(set(seen.values())) == len(seen)
    return hashes, firsts


def test_equal_words_and_no_others_have_equal_hashes(odd_texts):
    check(odd_texts)
    check([])


def test_words_longer_than_a_block_stay_whole(monkeypatch):
    monkeypatch.setattr(word_hashes, "BLOCK", 16)
    check(["a" * 100 + " b", "a" * 100, "short words only here and there, and there", "b" * 17])


def test_runs_of_words():
    hashes, firsts = check(["a b c", "b c", "a", "", "x a b c"])
    runs, first_runs = hash_runs(hashes, firsts, 2)
    assert first_runs.tolist() == [0, 2, 3, 4, 4, 7]
    assert runs[1] == runs[2] == runs[6] and runs[0] == runs[5]
    assert len(set(runs.tolist())) == 4
