"""Toxicity scores of whole texts, robust to obfuscated words.

Noisy channel: a word written with digits and signs for letters (`m0r0n`), with gaps
(`m o r o n`) or with repeated letters is a lattice of possible spellings. Viterbi finds
the likeliest under a character trigram model, and the restored words join the text before
it is scored. The score is the strongest evidence found: for every word and word beginning,
a lower confidence bound of the share of toxic texts among the labelled ones that use it.
Toxic texts in which a word first follows the same word count once, so that copies of one
text do not turn its rare words into evidence; a beginning counts once for each word that has it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.word_hashes import NOT_ALPHANUMERIC, hash_words, slices, text_bytes
from tripyard.workspace import new_work_dir

LETTERS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
GAPS = b" ._*-"
PUNCTUATION = "!|+"
BEGINNINGS = (4, 5, 6, 8)
EDGE = 26
RANGE_BITS = 13
TOXIC, CLEAN, TRIPLE = range(3)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of telling words with their risk, sorted by hash, and log probabilities of letter triples."""

    features: np.ndarray
    risks: np.ndarray
    triples: np.ndarray

    def __hash__(self) -> int:
        return id(self)


def spellings(word: str) -> list[tuple[str, ...]]:
    """The lattice of a noisy word: for each run of equal characters, what it may stand for."""
    out = []
    for run in re.finditer(r"([^ ._*-])\1*", word):
        for letter in [LETTERS_FOR.get(run[1], run[1])]:
            out.append(tuple(c * n for c in letter for n in range(1, min(len(run[0]), 2) + 1)))
    return [step for step in out if step[0].isalpha()]


@lru_cache(maxsize=200_000)
def restore(word: str, model: ToxicityModel) -> str:
    """The likeliest spelling of a noisy word (Viterbi over its lattice)."""
    best = {(EDGE, EDGE): (0.0, "")}
    for step in [*spellings(word), ("",)]:
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in best.items():
            for letters in step:
                x, y, total = a, b, score
                for code in [ord(c) - 97 for c in letters] or [EDGE]:
                    total += model.triples[x, y, code]
                    x, y = y, code
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = (total, text + letters)
        best = after
    return max(best.values())[1]


def noisy_words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """Words that look obfuscated in lower-case texts, each of which ends with a space, with the index of their text.

    These mix letters with signs or digits that stand for letters, hold a letter three times
    in a row, or are three or more single characters with one gap sign between each two (three need a
    letter among them). A word that ends in signs that may be punctuation comes without them, too.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[ord("a") : ord("z") + 1] = 1
    kinds[[ord(c) for c in LETTERS_FOR]] = 2
    kinds[list(GAPS)] = 4
    kind = np.concatenate([kinds[data], np.zeros(8, np.uint8)])
    letter, inside = kind & 1, (kind & 3) > 0
    n = len(data)
    joined = np.concatenate([data, np.zeros(8, np.uint8)])
    odd = (kind[:n] | kind[1 : n + 1]) & 7 == 3
    odd |= letter[:n].astype(bool) & (joined[:n] == joined[1 : n + 1]) & (joined[:n] == joined[2 : n + 2])
    ends = np.flatnonzero(np.concatenate([[True], ~inside[:n], [True]])) - 1
    hits = np.flatnonzero(odd)
    after = np.unique(np.searchsorted(ends, hits))
    spans = [(int(ends[k - 1]) + 1, int(ends[k])) for k in after]

    alone = inside[:n].copy()
    alone[1:] &= ~inside[: n - 1]
    alone[: n - 1] &= ~inside[1:n]
    alone = np.concatenate([alone, np.zeros(8, bool)])
    gap = (kind & 4) > 0
    link = alone[: n + 6] & gap[1 : n + 7] & np.concatenate([alone, [False]])[2 : n + 8]
    starts = np.flatnonzero(link[:n] & link[2 : n + 2])
    until = -1
    for start in starts.tolist():
        if start > until:
            until = start
            while link[until]:
                until += 2
            if until > start + 4:
                # The first letter may be a word of its own, as in "a f o o l".
                spans += [(start, until + 1), (start + 2, until + 1)]
            elif letter[start : until + 1].any():
                spans.append((start, until + 1))
    for a, b in spans:
        owner = int(np.searchsorted(offsets, a, "right")) - 1
        word = data[a:b].tobytes().decode()
        yield owner, word
        if word[-1] in PUNCTUATION and (plain := word.rstrip(PUNCTUATION)):
            yield owner, plain


def _restored(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """The texts in lower case, each with its restored words behind it."""
    nothing = pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), nothing, pa.scalar(" ", pa.large_string()))
    data, offsets = text_bytes(texts)
    more = [""] * len(texts)
    for i, j in slices(offsets):
        for owner, word in noisy_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]):
            more[i + owner] += " " + restore(word, model)
    return pc.binary_join_element_wise(texts, pa.array(more, pa.large_string()), nothing)


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of lower-case texts: first and end text, and of each word's features the hash, the text and the setting.

    The setting of a word is the word before it; that of a word's beginning is the word.
    """
    data, offsets = text_bytes(texts)
    for i, j in slices(offsets):
        at = offsets[i : j + 1] - offsets[i]
        words, firsts, parts = hash_words(data[offsets[i] : offsets[j]], at, NOT_ALPHANUMERIC, BEGINNINGS)
        owner = np.repeat(np.arange(j - i), np.diff(firsts))
        before = np.roll(words, 1)
        before[firsts[:-1][np.diff(firsts) > 0]] = 1
        kinds = 1 + len(BEGINNINGS)
        yield i, j, np.concatenate([words, *parts.values()]), np.tile(owner, kinds), np.concatenate([before, *[words] * len(parts)])


def _letter_triples(texts: pa.Array) -> np.ndarray:
    """How often each three letters (or word edges) follow one another."""
    data, _ = text_bytes(texts)
    counts = np.zeros(27**3, np.int64)
    for at in range(0, len(data), 1 << 22):
        part = data[max(0, at - 2) : at + (1 << 22)].astype(np.int32) - 97
        part[(part < 0) | (part > 25)] = EDGE
        counts += np.bincount(part[:-2] * 729 + part[1:-1] * 27 + part[2:], minlength=27**3)
    return counts


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text of every labelled document with its label, `toxic` (0 or 1); a document with two labels comes twice.

    Labels are packed by ranges of doc_id into some two bytes each and stored first, so that the planner knows
    their size: they are sent to the texts while that is small, and joined by a shuffle beyond.
    """
    path = new_work_dir(docs.sparkSession, "toxicity-labels")
    place = F.pmod("doc_id", F.lit(1 << RANGE_BITS))
    code = place * 2 + (F.col("toxic").cast("int") > 0).cast("int")
    known = labels.where("toxic is not null and doc_id is not null").select(F.shiftright("doc_id", RANGE_BITS).alias("range"), code.cast("short").alias("code"))
    known.groupBy("range").agg(F.sort_array(F.collect_list("code")).alias("codes")).write.parquet(path)
    packed = docs.sparkSession.read.parquet(path)
    own = F.filter("codes", lambda c: F.shiftright(c, 1) == place)
    found = docs.select("doc_id", "text", F.shiftright("doc_id", RANGE_BITS).alias("range")).join(packed, "range")
    return found.select("text", F.explode(own).alias("code")).select("text", (F.col("code") % 2).cast("int").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, least: int = 3, doubt: float = 3.5) -> ToxicityModel:
    """Learn from all labelled texts: `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    A word counts if `least` toxic texts use it; `doubt` is the number of standard deviations of
    the confidence bound. Labels that are null are ignored.
    """
    known = with_labels(docs, labels)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.zeros(27**3, np.int64)
        for batch in batches:
            texts = pc.utf8_lower(batch.column(0).cast(pa.large_string()).fill_null(""))
            toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
            triples += _letter_triples(texts)
            for i, j, features, owner, before in _features(texts):
                order = np.lexsort((features, owner))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (features[order[1:]] != features[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
                first = order[fresh]
                bad = toxic[i:j][owner[first]]
                yield _counts(TOXIC, features[first[bad]], before[first[bad]], np.ones(bad.sum()))
                clean, texts_with = np.unique(features[first[~bad]], return_counts=True)
                yield _counts(CLEAN, clean, np.zeros(len(clean)), texts_with)
        some = np.flatnonzero(triples)
        yield _counts(TRIPLE, some, np.zeros(len(some)), triples[some])

    rows = known.mapInArrow(counted, "kind int, feature long, before long, n long")
    once = rows.groupBy("kind", "feature", "before").agg(F.sum("n").alias("n"))
    sums = once.groupBy(F.when(F.col("kind") == TRIPLE, 1).otherwise(0).alias("kind"), "feature").agg(
        F.count_if(F.col("kind") == TOXIC).alias("toxic"), F.sum(F.when(F.col("kind") != TOXIC, F.col("n")).otherwise(1)).alias("texts")
    )
    share, z2 = F.col("toxic") / F.col("texts"), doubt * doubt
    spread = doubt * F.sqrt(share * (1 - share) / F.col("texts") + z2 / (4 * F.col("texts") * F.col("texts")))
    bound = (share + z2 / (2 * F.col("texts")) - spread) / (1 + z2 / F.col("texts"))
    told = sums.withColumn("risk", F.when(F.col("kind") == 0, bound).otherwise(F.col("texts").cast("double")))
    rows = told.where(f"kind = 1 or toxic >= {int(least)} and risk > 0.1 and feature != 0").select("kind", "feature", "risk").toPandas()
    words = rows[rows["kind"] == 0]
    features = words["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    triples = np.full(27**3, 0.1)
    letters = rows[rows["kind"] == 1]
    triples[letters["feature"].to_numpy(np.int64)] += letters["risk"].to_numpy()
    triples = triples.reshape(27, 27, 27)
    return ToxicityModel(features[order], words["risk"].to_numpy(np.float64)[order], np.log(triples / triples.sum(axis=2, keepdims=True)))


def _counts(kind: int, feature: np.ndarray, before: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(feature), kind, np.int32), feature.astype(np.uint64).view(np.int64), before.astype(np.uint64).view(np.int64), n.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "feature", "before", "n"])


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The risk of each text: that of its most telling word, 0 if it has none."""
    out = np.zeros(len(texts))
    if not len(model.features):
        return out
    seen = np.zeros(1 << 20, bool)
    seen[model.features >> np.uint64(44)] = True
    for i, _, features, owner, _ in _features(_restored(texts, model)):
        maybe = np.flatnonzero(seen[features >> np.uint64(44)])
        place = np.minimum(np.searchsorted(model.features, features[maybe]), len(model.features) - 1)
        hit = model.features[place] == features[maybe]
        np.maximum.at(out, i + owner[maybe[hit]], model.risks[place[hit]])
    return out


def toxicity(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.risks, model.triples))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [score_texts(texts.slice(i, 1000), _model(shared)) for i in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scored(text)


@lru_cache(maxsize=1)
def _model(shared) -> ToxicityModel:
    return ToxicityModel(*shared.value)
