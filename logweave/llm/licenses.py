"""Licence notices in documents, as an exact set-similarity join.

Text is cut into overlapping blocks of words, and a block matches a template
when it contains the wanted share of the template's distinct words. Words are
numbered from the rarest in the corpus to the most common. Three filters on
those numbers leave few pairs to verify, and lose none: a match must share one
of the template's rarest words (prefix), hold enough template words at all
(length), and still be able to reach the overlap from the first shared word on
(position).

The words of a short template can meet in a block by chance. A match is therefore
taken for a notice only if it keeps the wording: most words that are next to each
other in the template are so in the block.

Only the fixed template table is ever broadcast. Everything runs as DataFrame
functions inside the JVM.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a template that a block must contain, as a share.
MIN_CONTAINMENT = 0.9
# Neighbouring words of a template that are neighbours in a notice, as a share.
MIN_WORDING = 0.6
# Words per block, and words from one block to the next. Any passage of up to
# BLOCK_WORDS - BLOCK_STEP words lies whole in some block. Both are doubled for
# longer templates until that holds for them.
BLOCK_WORDS = 64
BLOCK_STEP = 32

# Labels and opening words of common licence notices.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Phrases that name a licence by themselves.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Characters between words, before letters are lower-cased.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_pattern(options: str) -> str:
    """Pattern for whole words; letters A-Z match either case."""
    return f"(?i)(?<!{WORD})(?:{options})(?!{WORD})"


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[0-9a-z]+", text.lower())))


def by_rarity(docs: DataFrame, words: list[str]) -> list[str]:
    """The given words from the rarest in the corpus to the most common."""
    found = F.regexp_extract_all("text", F.lit(words_pattern("|".join(words))), F.lit(0))
    counts = docs.select(F.explode(found).alias("word")).groupBy(F.lower("word").alias("word")).count()
    seen = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(words, key=lambda w: (seen.get(w, 0), w))


def pair(first, second):
    """One number for two word numbers in a row."""
    return first * 100_000 + second


def template_index(order: list[str], templates: list[tuple[str, str]], min_containment: float) -> list[tuple]:
    """A row per template and prefix word: the word's number, its position, what a match needs, and pairs of words."""
    rank = {w: i for i, w in enumerate(order, 1)}
    rows = []
    for label, text in templates:
        words = sorted(rank[w] for w in template_words(text))
        needed = math.ceil(min_containment * len(words) - 1e-9)
        written = [rank[w] for w in re.findall(r"[0-9a-z]+", text.lower())]
        pairs = sorted({pair(a, b) for a, b in zip(written, written[1:])})
        rows += [(w, i, label, words, needed, pairs) for i, w in enumerate(words[: len(words) - needed + 1])]
    return rows


def phrase_pattern(phrase: str) -> str:
    return words_pattern(f"{GAP}+".join(phrase.split()))


def block_scale(text: str) -> int:
    """How many times longer than usual the blocks for a template are."""
    n_words, scale = len(re.findall(f"{WORD}+", text)), 1
    while n_words > scale * (BLOCK_WORDS - BLOCK_STEP):
        scale *= 2
    return scale


def notice_matches(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Every block of every document that contains a template.

    Columns: ``doc_id``, ``first_word`` (of the block, from 0), ``label``,
    ``containment`` and ``wording``, the share of the template's neighbouring
    words that are neighbours in the block. Null texts have no blocks. Short templates are never looked
    for in the long blocks of others, which could hold their words by chance.
    """
    scales = sorted({block_scale(text) for _, text in templates}) or [1]
    parts = [scaled_matches(docs, [t for t in templates if block_scale(t[1]) == k], min_containment, k) for k in scales]
    return reduce(DataFrame.unionByName, parts)


def scaled_matches(docs: DataFrame, templates: list[tuple[str, str]], min_containment: float, scale: int) -> DataFrame:
    """Matches of templates that share one block length."""
    block_words, block_step = scale * BLOCK_WORDS, scale * BLOCK_STEP
    spark = docs.sparkSession
    order = by_rarity(docs, sorted({w for _, text in templates for w in template_words(text)}))
    index = template_index(order, templates, min_containment)
    prefix_words = [order[i - 1] for i in sorted({row[0] for row in index})]
    table = spark.createDataFrame(
        index, "number INT, template_at INT, label STRING, template ARRAY<INT>, needed INT, pairs ARRAY<INT>"
    )
    known = F.split(F.lit(" ".join(order)), " ")

    def numbers(words: Column) -> Column:
        return F.transform(words, lambda w: F.array_position(known, w).cast("int"))

    words = F.regexp_extract_all("text", F.lit(f"{WORD}+"), F.lit(0))
    blocks = (
        docs.where(F.col("text").rlike(words_pattern("|".join(prefix_words))))
        .select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            "words",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.size("words") - (block_words - block_step) - 1, F.lit(0)), F.lit(block_step))
            ).alias("first_word"),
        )
        .select(
            "doc_id",
            "first_word",
            numbers(F.transform(F.slice("words", F.col("first_word") + 1, block_words), F.lower)).alias("written"),
        )
        .withColumn("block", F.array_sort(F.array_distinct(F.filter("written", lambda r: r > 0))))
    )
    overlap = F.size(F.array_intersect("block", "template"))
    neighbours = F.zip_with("written", F.slice("written", 2, block_words), lambda a, b: pair(a, F.coalesce(b, F.lit(0))))
    wording = F.when(F.size("pairs") > 0, F.size(F.array_intersect(neighbours, "pairs")) / F.size("pairs")).otherwise(1.0)
    return (
        blocks.select("*", F.posexplode("block").alias("block_at", "number"))
        .join(F.broadcast(table), "number")
        .where(F.size("block") >= F.col("needed"))
        .where(
            F.least(F.size("block") - F.col("block_at"), F.size("template") - F.col("template_at")) >= F.col("needed")
        )
        .where(overlap >= F.col("needed"))
        .groupBy("doc_id", "first_word", "label")
        .agg(F.max(overlap / F.size("template")).alias("containment"), F.max(wording).alias("wording"))
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Licences named in each document.

    ``n_words``; ``n_base``, places where one of ``PHRASES`` stands, with the
    ``first_word`` and ``last_word`` they start at (null without any);
    ``base_labels`` from the phrases and ``labels`` with those of contained
    notices added, both sorted; ``score``, the best containment of a notice, 0
    without one. A null text has no words. Rows that share a ``doc_id`` share
    the notices found under it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    word = F.lit(f"{WORD}+")
    any_phrase = "|".join(f"{GAP}+".join(p.split()) for p, _ in PHRASES)
    has_phrase = text.rlike(words_pattern(any_phrase))

    def words_before(part: Column) -> Column:
        return F.regexp_count(part, word).cast("bigint")

    first = F.regexp_extract(text, f"(?s)^(.*?){words_pattern(any_phrase)}", 1)
    last = F.regexp_extract(text, f"(?s)^(.*){words_pattern(any_phrase)}", 1)
    places = [F.regexp_count(text, F.lit(phrase_pattern(p))) for p, _ in PHRASES]
    measured = docs.select(
        "doc_id",
        words_before(text).alias("n_words"),
        F.when(has_phrase, sum(places[1:], places[0])).otherwise(0).cast("bigint").alias("n_base"),
        F.when(has_phrase, words_before(first)).alias("first_word"),
        F.when(has_phrase, words_before(last)).alias("last_word"),
        F.when(
            has_phrase,
            F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, (_, label) in zip(places, PHRASES, strict=True)])),
        )
        .otherwise(F.array().cast("array<string>"))
        .alias("named"),
    )
    noticed = notice_matches(docs).where(F.col("wording") >= MIN_WORDING).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("containment").alias("score")
    )
    joined = measured.alias("m").join(noticed.alias("n"), F.col("m.doc_id").eqNullSafe(F.col("n.doc_id")), "left")
    return joined.select(
        "m.doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort(F.array_distinct("named")), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union("named", F.coalesce("noticed", F.array().cast("array<string>")))), ","
        ).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
