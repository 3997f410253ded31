"""Scores of documents by how much better a target language model predicts them than a background one.

Cross-entropy difference: two models of word pairs, equal in order, smoothing and vocabulary.
The target model counts texts known to be good, the background model all texts, its counts
scaled to as many words as the target has. The score is the mean over a text's words of the
background loss less the target loss; the higher, the more it resembles the target.

Texts are dealt over blocks of bounded size, and those of a block are scored by what both models
count in all other blocks. So no text is judged by itself, and texts in the target are judged
like any others. (Taking out only the text itself would lower the scores of the target's texts.)

A word is a run of letters and digits, or one of other signs: bad texts are often known by those.
Words and pairs are told apart by 64-bit hashes, and each has a count of its own. A block asks
once for each word and pair in it, however often it stands there, and the answers come back to
the block, where its texts are scored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.word_hashes import NOT_ALPHANUMERIC, WHITE_SPACE, hash_words, mix, slices, text_bytes

EDGE = np.uint64(0x5851F42D4C957F2D)


KINDS = np.ones(256, np.uint8)
KINDS[list(NOT_ALPHANUMERIC)] = 2
KINDS[list(WHITE_SPACE)] = 0


class Grams(NamedTuple):
    """The words of some texts, then their pairs, then an edge for each text with words: `known` are the distinct ones in order."""

    known: np.ndarray
    which: np.ndarray
    owner: np.ndarray
    first_words: np.ndarray

    def counts(self, good: np.ndarray) -> np.ndarray:
        """How often each stands in texts marked `good`, and in all."""
        return np.array([np.bincount(which, minlength=len(self.known)) for which in (self.which[good[self.owner]], self.which)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the index of each text's first word, with the end last."""
    kinds = KINDS[data]
    turns = np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)) + 1
    words, firsts, _ = hash_words(np.insert(data, turns, ord(" ")), offsets + np.searchsorted(turns, offsets), WHITE_SPACE, block=1 << 19)
    return words, firsts


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and which of them each value is; takes half the memory of np.unique."""
    order = np.argsort(values)
    values = values[order]
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    known = values[fresh]
    del values
    which = np.empty(len(order), np.int32)
    which[order] = np.cumsum(fresh, dtype=np.int32)
    which -= 1
    return known, which


def _all_grams(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hashes of the words, of their pairs, and an edge for each text with words."""
    begins = firsts[:-1][np.diff(firsts) > 0]
    before = np.roll(words, 1)
    before[begins] = EDGE
    return np.concatenate([words, mix(before + (mix(words) << np.uint64(1)) + np.uint64(1)), np.full(len(begins), EDGE)])


def _grams(texts: pa.Array) -> Grams:
    words, firsts = _words(*text_bytes(texts))
    n_words = np.diff(firsts)
    known, which = _distinct(_all_grams(words, firsts))
    owner = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
    return Grams(known, which, np.concatenate([owner, owner, np.flatnonzero(n_words).astype(np.int32)]), firsts)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds as bytes, all lowest ones first: small numbers then compress well."""
    parts = [np.ascontiguousarray(values[i:j], np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for i, j in zip(bounds, bounds[1:], strict=False)]
    return pa.array(parts, pa.binary())


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(part.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for part in column]


def _texts(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts of a block, and which of them the target lists."""
    listed = table["listed"].combine_chunks()
    texts = table.filter(pc.invert(listed))
    return texts, pc.is_in(texts["doc_id"], table.filter(listed)["doc_id"].combine_chunks()).to_numpy().astype(bool)


def vocabulary_size(docs: DataFrame) -> int:
    """About how many distinct words all of `docs` (text) hold, within one or two percent."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for i, j in slices(offsets):
                words, _ = _words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(words).view(np.int64))], names=["word"])

    return docs.select("text").mapInArrow(distinct, "word long").agg(F.approx_count_distinct("word", 0.01)).first()[0]


def score_documents(docs: DataFrame, target: DataFrame, prior: float = 100.0, block_bytes: int = 6 << 20, least_blocks: int = 8) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, target_loss, background_loss (means per word) and score, their difference.

    `target` (doc_id) names the good texts among `docs`; ids that are null, repeated or unknown
    add nothing. To score texts from elsewhere, add them to `docs`.
    After a word seen c times, its followers' counts weigh c and their overall frequency weighs
    `prior`. Null texts and texts without words have null losses and a score of 0; without any
    target all scores are 0. Other columns are ignored. Blocks hold about `block_bytes` of text,
    or one longer text, and rows that share an id share a block; there are at least `least_blocks`,
    so that models miss little of the texts.
    """
    vocabulary = vocabulary_size(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(size // block_bytes + 1, least_blocks)
    # A bucket gets the questions of about two blocks' worth of text, which take a few times their room.
    n_buckets = n_blocks // 2 + 1
    # The target's ids travel to the blocks of their texts, which spares a join that could shuffle all texts once more.
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("listed"))
    ids = target.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("listed"))
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    blocks = texts.union(ids.distinct()).withColumn("block", F.pmod(place, F.lit(n_blocks))).repartition("block")

    def ask(table: pa.Table) -> pa.Table:
        texts, marked = _texts(table)
        grams = _grams(texts["text"].combine_chunks())
        n_words = np.diff(grams.first_words)
        # The first question, in a bucket of its own, is for the number of all words.
        good, n = np.insert(grams.counts(marked), 0, [n_words[marked].sum(), n_words.sum()], axis=1)
        known = np.insert(grams.known, 0, 0)
        # Buckets are ranges of hashes, so that answers in their order fit the questions.
        bucket = (((known >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(np.int64)
        bucket[0] = -1
        asked, first = np.unique(bucket, return_index=True)
        bounds = np.append(first, len(bucket))
        block = np.full(len(asked), table["block"][0].as_py())
        # Each hash is sent as its distance from the one before.
        steps = np.diff(known, prepend=np.uint64(0))
        steps[first] = known[first]
        columns = [pa.array(asked), pa.array(block), *[_packed(c, bounds) for c in (steps.view(np.int64), good, n)]]
        return pa.table(columns, names=["bucket", "block", "grams", "good", "n"])

    def answer(table: pa.Table) -> pa.Table:
        """How often each gram asked for stands in all other blocks."""
        grams = [np.cumsum(steps) for steps in _unpacked(table["grams"])]
        bounds = np.cumsum([0, *map(len, grams)])
        _, which = _distinct(np.concatenate(grams))
        others = []
        for name in ("good", "n"):
            own = np.concatenate(_unpacked(table[name]))
            others.append(_packed(np.bincount(which, own).astype(np.int64)[which] - own, bounds))
        return pa.table([table["block"], table["bucket"], *others], names=["block", "bucket", "good", "n"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, _ = _texts(table)
        grams = _grams(texts["text"].combine_chunks())
        n_words = np.diff(grams.first_words)
        n = int(n_words.sum())
        owner, begins = grams.owner[:n], grams.first_words[:-1][n_words > 0]
        answers = answers.sort_by("bucket")
        others = [np.concatenate(_unpacked(answers[name])) for name in ("good", "n")]
        size = others[0][0]
        sums = []
        for counts in others:
            seen = counts[1:] * (size / max(counts[0], 1))
            word, pair, edge = (seen[which] for which in np.split(grams.which, [n, 2 * n]))
            before = np.roll(word, 1)
            before[begins] = edge
            pair += prior * ((word + 1) / (size + vocabulary))
            loss = -np.log(pair / (before + prior))
            sums.append(np.bincount(owner, loss, len(n_words)) / np.maximum(n_words, 1))
        empty = n_words == 0
        columns = [texts["doc_id"], pa.array(n_words.astype(np.int64)), *[pa.array(s, mask=empty) for s in sums], pa.array(sums[1] - sums[0])]
        return pa.table(columns, names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    asked = blocks.groupBy("block").applyInArrow(ask, "bucket long, block long, grams binary, good binary, n binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, good binary, n binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, score double"
    )
