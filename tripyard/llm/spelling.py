"""Groups the spelling variants of a corpus: for each word the far more frequent one that it is a slip of.

Words one edit apart are found through an index of grams of variable length. A gram dictionary
holds the frequent grams; at every place of a word its gram grows until it is no longer frequent, so
that lists stay short. An edit affects only the grams that span it. If at most k grams of
a word can be affected by one edit, its k + 1 rarest grams include one that the near word has among
its own rarest, at the same distance from the start or the end. So only these short lists are merged,
and what they bring together is verified.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.workspace import use_checkpoints

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
END = "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, shortest: int = LONGEST_GRAM + 1) -> DataFrame:
    """Every run of `shortest` or more Latin letters (A-Z, a-z, U+00C0 to U+00FF) in whole texts, A-Z in lower case.

    One row (doc_id, word) per occurrence; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit("([A-Za-zÀ-ÿ]{%d,})" % shortest))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def count_words(words: DataFrame, shortest: int = LONGEST_GRAM + 1, least: int = 5) -> DataFrame:
    """Word and n, its occurrences, for words of `shortest` or more characters that occur `least` times or more."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame, parts: int = 50_000) -> dict[str, int]:
    """Grams that may grow, with their counts: those that make up over 1 / `parts` of all grams of their length.

    So there are fewer than `parts` of each length, however many words there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                word += END
                for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                    counts.update(word[p : p + size] for p in range(len(word) - size + 1))
            yield pa.RecordBatch.from_pydict({"gram": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    grams = words.select("word").mapInArrow(counted, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    return {gram: n for gram, n in grams.where(F.col("n") > total / parts).collect()}


def word_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each place of a word: as short as possible, but not frequent unless it is of full length or ends the word."""
    word += END
    out = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < LONGEST_GRAM and word[start:end] in frequent:
            end += 1
        out.append(word[start:end])
    return out


def telling_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams with their places: one more than a single edit can affect.

    An edit affects the grams that hold the changed letter, or both neighbours of an added one.
    """
    grams = word_grams(word, frequent)
    change = [0] * (len(word) + 2)
    for start, gram in enumerate(grams):
        change[start] += 1
        change[min(start + len(gram), len(word))] -= 1
    affected = most = 0
    for step in change:
        affected += step
        most = max(most, affected)
    return sorted(enumerate(grams), key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[: most + 1]


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of `counts` (word, n) that differ by one inserted, deleted or replaced character, in both directions.

    Returns word, near and near_n. Words must be distinct and longer than the longest gram,
    so that no edit can affect all grams of a word.
    """
    spark = counts.sparkSession
    shared = spark.sparkContext.broadcast(frequent_grams(counts))

    def listed(probe: bool):
        def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, keys = [], []
                for row, word in enumerate(batch.column(0).to_pylist()):
                    size = len(word)
                    for place, gram in telling_grams(word, shared.value):
                        # A word with one letter more has the gram at the same place, or one later.
                        found = [(size, place), (size - 1, place), (size - 1, place - 1)] if probe else [(size, place)]
                        keys += [f"{length} {at} {gram}" for length, at in found]
                        rows += [row] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)], ["key", "word", "n"])

        return lists

    words = counts.select("word", "n")
    index = words.mapInArrow(listed(False), "key string, word string, n long")
    probes = words.mapInArrow(listed(True), "key string, near string, near_n long")
    pairs = index.join(probes, "key").where("(char_length(word) < char_length(near) or word < near) and levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """Per word of `counts` (word, n): the form it is a variant of, and the root that forms lead to.

    The form is the most frequent near word (ties: the smallest), if it is at least `times` as
    frequent as the word, else null; n_near is the number of near words and form_n the form's
    count. The root follows forms to the last; it is the word itself if it has none.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    use_checkpoints(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= times * F.col("n")
    words = counts.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n"),
    )
    words = words.checkpoint()
    # Every step leads to a more frequent word, and each round doubles the steps taken.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond").checkpoint()
        roots = moved.select("word", "root")
        if moved.where("beyond is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
