"""License notices in texts: exact phrases by place, and known notices by set similarity.

The similarity join finds every line that holds enough of a notice's words. As notices are
often wrapped, the words on both sides of a line break, as many as a whole notice has, count
as one more line; signs that mark comments are no words. A line needs at
least as many of the notices' words as the smallest threshold asks for (length filter). Words
are ordered by how rare they are in all lines that have so many; a line can only reach the
threshold if it has one of the rarest words of the notice (prefix filter) and enough of the
notice is left from there on (positional filter, which the index of rarest words already
fulfils). Lines that pass are counted in full. All of it is SQL functions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.decontamination import CAPITALS, SMALL, WORD, words_of
from tripyard.workspace import use_checkpoints

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
    "gpl": "This work is licensed under the GNU General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}


NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def phrase_places(words: Column, phrase: str) -> Column:
    """Where (from 0) the words of a phrase stand one after another in an array of words."""
    parts = phrase.split()
    there = lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts))
    last = F.size(words) - len(parts)
    at = F.filter(F.transform(words, lambda _, i: i), lambda i: (i <= last) & (F.get(words, i) == parts[0]) & there(i))
    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), at).otherwise(F.array().cast("array<int>"))


def text_pieces(text: Column, reach: int, step: int = 200) -> Column:
    """The words and line breaks of a text, in pieces of `step` with `reach` more on either side."""
    # A break takes in all that is no word behind it, so that empty lines and comment marks add none.
    parts = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(rf"{WORD}|\n{NO_WORD}*"), 0)
    starts = lambda all_parts: F.sequence(F.lit(0), F.greatest(F.size(all_parts) - 1, F.lit(0)), F.lit(step))
    cut = lambda all_parts: F.transform(
        starts(all_parts), lambda i: F.slice(all_parts, F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach)) + step + reach)
    )
    # The array is bound once by the outer lambda instead of being worked out for every piece.
    return F.flatten(F.transform(F.array(parts), cut))


def words_around_breaks(piece: Column, reach: int) -> Column:
    """For every line break in a piece: the up to `reach` words on either side, in an array with the breaks among them."""
    breaks = F.array_compact(F.transform(piece, lambda part, i: F.when(part.startswith("\n"), i)))
    return F.transform(breaks, lambda i: F.slice(piece, F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach)) + reach + 1))


def notice_shares(docs: DataFrame, notices: dict[str, str], percent: int = 80) -> DataFrame:
    """Per doc_id of `docs` and label: `share`, the largest part of a notice's distinct words that one line, or the words around a line break, hold, if at least `percent`."""
    spark = docs.sparkSession
    use_checkpoints(spark)
    known = spark.createDataFrame(list(notices.items()), "label string, notice string")
    known = known.select("label", F.array_distinct(words_of(F.col("notice"))).alias("of_notice"))
    texts = {row["label"]: row["of_notice"] for row in known.collect()}
    least = {label: -(-percent * len(words) // 100) for label, words in texts.items()}
    vocabulary = sorted({word for words in texts.values() for word in words})
    all_words = F.array(*map(F.lit, vocabulary))
    # Whoever lacks as many words of a notice as it has beyond the threshold, and one more, cannot reach it. Long words are rare.
    telling = {word for label, words in texts.items() for word in sorted(words, key=len)[least[label] - 1 :]}
    docs = docs.where(F.col("text").rlike("(?i)" + "|".join(sorted(telling))))
    lines = docs.select("doc_id", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    # Half as much again leaves room for the breaks.
    reach = max((len(notice.split()) for notice in notices.values()), default=0) * 3 // 2
    pieces = docs.select("doc_id", F.explode(text_pieces(F.col("text"), reach)).alias("piece"))
    pieces = pieces.withColumn("common", F.array_intersect("piece", all_words))
    # No line break in a piece has more of a notice around it than the whole piece holds.
    held = [F.size(F.array_intersect("common", F.array(*map(F.lit, words)))) >= least[label] for label, words in texts.items()]
    wrapped = pieces.where(reduce(or_, held, F.lit(False))).select("doc_id", F.explode(words_around_breaks(F.col("piece"), reach)).alias("words"))
    lines = lines.select("doc_id", words_of(F.col("line")).alias("words")).union(wrapped)
    lines = lines.select("doc_id", F.array_intersect("words", all_words).alias("common"))
    lines = lines.where(F.size("common") >= min(least.values())).checkpoint()

    counts = lines.select(F.explode("common").alias("word")).groupBy("word").count()
    order = {row["word"]: (row["count"], row["word"]) for row in counts.collect()}
    rank = {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: order.get(w, (0, w))))}
    entries = []
    for label, words in texts.items():
        ordered, needed = sorted(words, key=rank.get), least[label]
        entries += [(label, ordered, needed, word, k) for k, word in enumerate(ordered[: len(words) - needed + 1])]
    index = spark.createDataFrame(entries, "label string, of_notice array<string>, needed int, word string, place int")

    rare = F.array(*map(F.lit, sorted({entry[3] for entry in entries})))
    likely = lines.select("doc_id", "common", F.explode(F.array_intersect("common", rare)).alias("word"))
    enough = F.size("common") >= F.col("needed")
    matched = likely.join(F.broadcast(index), "word").where(enough)
    held = F.size(F.array_intersect("common", "of_notice"))
    return matched.where(held >= F.col("needed")).groupBy("doc_id", "label").agg(F.max(held / F.size("of_notice")).alias("share"))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts all places of the phrases, first_word and last_word are the smallest and
    largest start (words from 0, else null). base_labels come from phrases, labels also from
    notices, both sorted and joined by commas, empty if there are none. score is 1 for a
    phrase, else the share found of the closest notice, else 0. Null texts have
    no words. Rows that share a doc_id share their notices. Other columns are ignored.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    places = [phrase_places(F.col("words"), phrase) for phrase in phrases]
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), *[p.alias(f"p{k}") for k, p in enumerate(places)])
    columns = [F.col(f"p{k}") for k in range(len(phrases))]
    labels = F.array_compact(F.array(*[F.when(F.size(c) > 0, label) for c, label in zip(columns, phrases.values(), strict=True)]))
    base = found.select("doc_id", "n_words", F.concat(*columns).alias("starts"), F.array_sort(F.array_distinct(labels)).alias("base"))
    shares = notice_shares(docs, notices, percent).groupBy(F.col("doc_id").alias("near_id"))
    near = shares.agg(F.collect_set("label").alias("near"), F.max("share").alias("share"))
    return base.join(near, base["doc_id"].eqNullSafe(near["near_id"]), "left").select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("near", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
