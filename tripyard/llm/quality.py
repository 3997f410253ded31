"""Quality of whole texts, judged line by line with a linear-chain conditional random field.

Every line is good or bad. What speaks for either is its own look and that of the lines next
to it (length, capitals, signs, digits, repeated words), and that neighbours mostly are of
one kind. Forward-backward gives each line its probability of being good; their mean, weighted
by length, is the share of good text, and a fitted curve turns it into the chance of a good label.

All chains of a batch are one sequence of 2 x 2 matrices. The matrix of a text's first line has equal
rows, which cuts it off from the text before, so products over the whole sequence serve every text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.word_hashes import WHITE_SPACE, hash_words, mix, slices, text_bytes

SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
SIZES = np.array([1, 5, 20, 60, 150, 400, 1500])
BINS = 8
LOOKS = 8
CODES = 3 * LOOKS
BAD, GOOD = 0, 1


@dataclass(frozen=True)
class QualityModel:
    """Weights for a good line by look and place, log weights of a line's kind after another's, and the curve of the score."""

    looks: np.ndarray
    steps: np.ndarray
    start: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((4, 256), bool)
    kinds[0, ord("A") : ord("Z") + 1] = True
    kinds[1, ord("0") : ord("9") + 1] = True
    kinds[2, [ord(c) for c in ".,;:!?"]] = True
    kinds[3, [ord(c) for c in "\"#$%&()*+/<=>@[\\]^_`{|}~"]] = True
    return kinds


KINDS = _byte_kinds()


def line_looks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: each text's first line (with the end last), line lengths in bytes, and codes of each line.

    The codes number the looks of a line, of the line before and of the line after it within the text.
    A text has one line more than it has line feeds, so that an empty or null one has an empty line.
    """
    nothing = pa.scalar("", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, pa.scalar("\n", pa.large_string()))
    data, offsets = text_bytes(ended)
    for i, j in slices(offsets):
        part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        ends = np.flatnonzero(part == ord("\n")) + 1
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        words, firsts, _ = hash_words(part, np.append(starts, len(part)), WHITE_SPACE)
        n_words = np.diff(firsts)
        line = np.repeat(np.arange(len(starts)), n_words)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        distinct = np.unique(mix(words ^ mix(line.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        some = np.maximum(n_words, 1)
        shares = [np.add.reduceat(kind[part], starts, dtype=np.int64) / sizes for kind in KINDS]
        shares.append(np.bincount(line, again, len(starts)) / some)
        shares.append(1 - np.bincount(line[distinct], minlength=len(starts)) / some)
        looks = [np.searchsorted(SHARES, s) for s in shares]
        looks += [np.searchsorted(SIZES, sizes - 1, "right"), np.minimum(sizes // some // 2, BINS - 1)]

        first_lines = np.searchsorted(starts, at)
        here = np.stack(looks, axis=1) + np.arange(LOOKS) * (BINS + 1)
        none = np.arange(LOOKS) * (BINS + 1) + BINS
        before, after = np.roll(here, 1, axis=0), np.roll(here, -1, axis=0)
        before[first_lines[:-1]] = none
        after[first_lines[1:] - 1] = none
        width = LOOKS * (BINS + 1)
        yield first_lines, sizes, np.concatenate([here, before + width, after + 2 * width], axis=1).astype(np.int16)


def _scaled(m: np.ndarray) -> np.ndarray:
    return m / (m[0, 0] + m[0, 1] + m[1, 0] + m[1, 1])


def _products(m: np.ndarray, reach: int) -> np.ndarray:
    """Products of each matrix (last axis) with up to `reach` before it, scaled so that they don't vanish."""
    step = 1
    while step < min(reach, m.shape[2]):
        a, b = m[:, :, :-step], m[:, :, step:]
        m = np.concatenate([m[:, :, :step], _scaled(a[:, :1] * b[:1] + a[:, 1:] * b[1:])], axis=2)
        step *= 2
    return m


def _chances(model: QualityModel, first_lines: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities of each line being bad and good, and of each pair of kinds for a line and the one before. Lines are the last axis."""
    weight = np.clip(model.looks[codes].sum(axis=1), -30, 30)
    emit = np.stack([np.exp(-weight / 2), np.exp(weight / 2)])
    m = np.exp(model.steps)[:, :, None] * emit[None]
    firsts, lasts = first_lines[:-1], first_lines[1:] - 1
    m[:, :, firsts] = (np.exp(model.start)[:, None] * emit[:, firsts])[None]
    m = _scaled(m)
    reach = int(np.diff(first_lines).max())
    ahead = _products(m, reach)[0]
    behind = np.ones_like(ahead)
    backwards = _products(m[:, :, ::-1].transpose(1, 0, 2), reach + 1)[:, :, ::-1].transpose(1, 0, 2)
    behind[:, :-1] = backwards[:, 0, 1:] + backwards[:, 1, 1:]
    behind[:, lasts] = 1
    lines = ahead * behind
    lines /= lines[0] + lines[1]
    pairs = np.zeros_like(m)
    pairs[:, :, 1:] = _scaled(ahead[:, None, :-1] * m[:, :, 1:] * behind[None, :, 1:])
    pairs[:, :, firsts] = 0
    return lines, pairs


def _fit_chain(first_lines: np.ndarray, codes: np.ndarray, good: np.ndarray, rounds: int, penalty: float) -> QualityModel:
    """Weights that make the given kinds of lines likely, by gradient steps with momentum and a step size for each weight."""
    n = 3 * LOOKS * (BINS + 1)
    values, slow, fast = np.zeros(n + 6), np.zeros(n + 6), np.zeros(n + 6)
    kinds = good.astype(np.int64)
    inner = np.ones(len(good), bool)
    inner[first_lines[:-1]] = False
    inner = np.flatnonzero(inner)
    seen_steps = np.bincount(kinds[inner - 1] * 2 + kinds[inner], minlength=4)
    seen_starts = np.bincount(kinds[first_lines[:-1]], minlength=2)
    for k in range(1, rounds + 1):
        model = QualityModel(values[:n], values[n : n + 4].reshape(2, 2), values[n + 4 :])
        lines, pairs = _chances(model, first_lines, codes)
        looks = np.bincount(codes.ravel(), np.repeat(good - lines[GOOD], CODES), n)
        steps, starts = seen_steps - pairs.sum(axis=2).ravel(), seen_starts - lines[:, first_lines[:-1]].sum(axis=1)
        slope = np.concatenate([looks, steps, starts]) - penalty * values
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2
        values = values + 0.1 * (slow / (1 - 0.9**k)) / (np.sqrt(fast / (1 - 0.99**k)) + 1e-9)
    return QualityModel(values[:n], values[n : n + 4].reshape(2, 2), values[n + 4 :])


def _good_share(model: QualityModel, first_lines: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    lines, _ = _chances(model, first_lines, codes)
    return np.add.reduceat(lines[GOOD] * sizes, first_lines[:-1]) / np.add.reduceat(sizes, first_lines[:-1])


def _odds(share: np.ndarray) -> np.ndarray:
    return np.log((share + 0.01) / (1.01 - share))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 5_000, rounds: int = 60, penalty: float = 1.0) -> QualityModel:
    """Learn from labelled texts: `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    `sample` bounds the labelled rows that are used, drawn by a hash of doc_id; only codes of their
    lines reach the driver. Labels that are null are ignored. Without labels every text scores a half.
    All lines of a text first take its label. Then lines of bad texts that look good by this
    first model count as good, except each text's worst, and the weights are fitted again.
    """
    drawn = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", F.col("quality").cast("long"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for first_lines, sizes, codes in line_looks(batch.column(1)):
                n = len(first_lines) - 1
                spans = list(zip(first_lines[:-1], first_lines[1:]))
                blobs = [[x[a:b].tobytes() for a, b in spans] for x in (sizes.astype(np.int64), codes)]
                some = batch.slice(done, n)
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(2), *map(pa.array, blobs)], ["doc_id", "quality", "sizes", "codes"])
                done += n

    rows = known.mapInArrow(coded, "doc_id long, quality long, sizes binary, codes binary").orderBy("doc_id", "quality").collect()
    if not rows:
        return QualityModel(np.zeros(3 * LOOKS * (BINS + 1)), np.zeros((2, 2)), np.zeros(2))
    sizes = np.frombuffer(b"".join(r["sizes"] for r in rows), np.int64)
    codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.int16).reshape(-1, CODES)
    first_lines = np.concatenate([[0], np.cumsum([len(r["sizes"]) // 8 for r in rows])])
    label = np.array([r["quality"] > 0 for r in rows])
    of_text = np.repeat(label, np.diff(first_lines))
    model = _fit_chain(first_lines, codes, of_text, rounds, penalty)

    alone = model.looks[codes].sum(axis=1)
    worst = np.repeat(np.minimum.reduceat(alone, first_lines[:-1]), np.diff(first_lines))
    model = _fit_chain(first_lines, codes, of_text | (alone > 0) & (alone > worst), rounds, penalty)

    # Logistic regression on one value by Newton's method, drawn towards the curve of the share itself.
    x = np.stack([_odds(_good_share(model, first_lines, sizes, codes)), np.ones(len(label))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (label - p) - (curve - [1.0, 0.0])
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return QualityModel(model.looks, model.steps, model.start, float(max(curve[0], 0.01)), float(curve[1]))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The chance of each text to be labelled good."""
    shares = [_good_share(model, *found) for found in line_looks(texts)]
    odds = model.slope * _odds(np.concatenate([np.zeros(0), *shares])) + model.offset
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def quality(text: Column, model: QualityModel) -> Column:
    """The score of a text column, from 0 (bad) to 1 (good); null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return scored(text)


def good_lines(text: Column, model: QualityModel) -> Column:
    """For each line of a text its probability of being good, as an array."""

    @F.arrow_udf("array<double>")
    def judged(texts: pa.Array) -> pa.Array:
        out = []
        for first_lines, _, codes in line_looks(texts):
            lines, _ = _chances(model, first_lines, codes)
            out += [lines[GOOD, a:b] for a, b in zip(first_lines[:-1], first_lines[1:])]
        return pa.array(out, pa.list_(pa.float64()))

    return judged(text)
