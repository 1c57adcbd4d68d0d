"""License scans: fixed phrases, and blocks of text that contain most of a license notice."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tables import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Most words of all notices together: they travel to every task.
MOST_NOTICE_WORDS = 20_000

# Phrases that name a license, with its label.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Customary notices of common licenses, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
]


def words_of(text: str) -> list[str]:
    """The words of a phrase or notice, as :func:`word_array` splits a column."""
    return re.findall(WORD, text.translate(str.maketrans(CAPITALS, CAPITALS.lower())))


def word_array(text: Column) -> Column:
    """All words of a text, A-Z lower-cased: runs of letters, digits and anything beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def strings(values: list[str]) -> Column:
    """A constant array of strings."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def places(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after the other: their first words, counted from 0."""
    starts = F.sequence(F.lit(0), F.size(words) - len(phrase))
    found = F.filter(starts, lambda at: F.slice(words, at + 1, len(phrase)) == strings(phrase))
    # Most texts lack some word of the phrase altogether.
    possible = F.size(F.array_intersect(strings(phrase), words)) == len(set(phrase))
    return F.when(possible & (F.size(words) >= len(phrase)), found).otherwise(F.array().cast("array<int>"))


def needed(notice: list[str], threshold: float) -> int:
    """How many different words of a notice a block must have."""
    return math.ceil(threshold * len(notice) - 1e-9)


def notices_in_blocks(texts: DataFrame, notices: list[tuple[str, list[str]]], threshold: float) -> DataFrame:
    """Every (row, label, containment) where a block of a text has enough of a notice's words.

    ``texts`` are (row, words, known): all words, and the different ones that notices use.
    An exact set-similarity join. Words are put in one order for all, rarest in the corpus
    first. A block and a notice with enough words in common then share one in the first few
    of each (prefix filter); the block must be long enough (length filter), and so must be
    what follows the shared word on both sides (positional filter). Pairs left are counted.
    """
    counts = dict(texts.select(F.explode("known").alias("word")).groupBy("word").count().collect())
    order = sorted({word for _, words in notices for word in words}, key=lambda word: (counts.get(word, 0), word))
    rank = {word: at for at, word in enumerate(order)}
    beginnings = []
    for label, words in notices:
        own, need = sorted(set(words), key=rank.get), needed(sorted(set(words)), threshold)
        beginnings += [(own[at], label, at, need, own) for at in range(len(own) - need + 1)]
    notice = texts.sparkSession.createDataFrame(
        beginnings, "word string, label string, at int, need int, notice array<string>"
    )
    least = min((row[3] for row in beginnings), default=1)

    # A notice lies within one block, as each is twice as long as the longest and overlaps the next by half.
    step = max((len(words) for _, words in notices), default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    cut = F.transform(starts, lambda at: F.array_intersect(strings(order), F.slice("words", at, 2 * step)))
    blocks = texts.select("row", F.explode(cut).alias("block")).where(F.size("block") >= least)
    first = F.slice("block", 1, F.size("block") - least + 1)
    tried = blocks.select("row", "block", F.posexplode(first).alias("place", "word"))
    size, room = F.size("block"), F.least(F.size("notice") - F.col("at"), F.size("block") - F.col("place"))
    pairs = tried.join(F.broadcast(notice), "word").where(
        (size >= F.col("need")) & (F.col("place") <= size - F.col("need")) & (room >= F.col("need"))
    )
    common = F.size(F.array_intersect("notice", "block"))
    return pairs.where(common >= F.col("need")).select("row", "label", (common / F.size("notice")).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Licenses that each whole text names or quotes.

    ``phrases`` are (phrase, label), ``notices`` (label, text). Returns one row per
    row of ``docs``: doc_id, n_words; n_base, first_word and last_word, the number of
    places where a phrase stands and the first and last of them in words from 0;
    base_labels, the labels of those phrases; labels, these and the labels of notices of
    which some block of the text has at least ``threshold`` of the different words; and
    score, the greatest such share, 1 where a phrase stands and 0 without a label. Labels
    are sorted and comma-joined. Null and empty texts have no words, labels or places.
    """
    split = [(label, words_of(text)) for label, text in notices]
    split = [(label, words) for label, words in split if words]
    if sum(len(words) for _, words in split) > MOST_NOTICE_WORDS:
        raise ValueError(f"notices have more than {MOST_NOTICE_WORDS} words")
    rows = docs.select("doc_id", word_array(F.col("text")).alias("words"))
    found = [(places(F.col("words"), words_of(phrase)), label) for phrase, label in phrases]
    known = F.array_intersect(strings(sorted({word for _, words in split for word in words})), F.col("words"))
    rows = rows.select("doc_id", "words", known.alias("known"), *[at.alias(f"at{i}") for i, (at, _) in enumerate(found)])
    # A text without enough words of any notice has no block with enough.
    enough = F.lit(False)
    for _, words in split:
        own = sorted(set(words))
        enough |= F.size(F.array_intersect(strings(own), "known")) >= needed(own, threshold)
    all_places = F.flatten(F.array(*[F.col(f"at{i}") for i in range(len(found))]))
    base = [F.when(F.size(f"at{i}") > 0, label) for i, (_, label) in enumerate(found)]
    rows = saved(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.size("words").cast("long").alias("n_words"), all_places.alias("places"),
        F.array_distinct(F.array_compact(F.array(*base))).cast("array<string>").alias("base"),
        "known", F.when(enough, F.col("words")).alias("words"),
    ))
    quoted = notices_in_blocks(rows.where("words is not null"), split, threshold).groupBy("row").agg(
        F.collect_set("label").alias("quoted"), F.max("containment").alias("containment")
    )
    labels = F.array_union("base", F.coalesce("quoted", F.array().cast("array<string>")))
    return rows.drop("words", "known").join(quoted, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
