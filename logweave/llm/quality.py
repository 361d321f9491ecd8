"""Quality rules: which documents read like trusted text.

Every document is scored by the log-likelihood ratio of its hashed word
n-grams under two multinomials: one counted over trusted documents, one over
the whole corpus. The score is the mean over the document's n-grams, so long
and short documents are judged alike, and one fixed threshold decides. Plain
rules on length and repetition come first.

Everything runs as DataFrame functions inside the JVM: one pass counts the
n-grams of the whole corpus, a second scores each document where it lies.
Nothing but the bucket counts is ever shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Buckets of the hashed n-grams. The weights are one array of this length.
BUCKETS = 16_384
# A document is kept from this mean log-likelihood ratio on.
MIN_SCORE = -0.07
# Trusted documents used for the target distribution; their ids are broadcast,
# so this bounds the broadcast to a few hundred kilobytes.
MAX_TRUSTED = 20_000

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def ngram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of a document's single words and word pairs, repeats included."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    pairs = F.when(
        F.size(hashes) > 1,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 2),
            lambda i: F.pmod(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)), F.lit(buckets)).cast("int"),
        ),
    ).otherwise(F.array().cast("array<int>"))
    return F.concat(single, pairs)


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, chosen by id hash."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def ngram_weights(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of trusted text against the whole corpus, per bucket.

    Counts cover all documents. Add-one smoothing keeps every weight finite;
    without any trusted document all weights are zero.
    """
    trusted = trusted_ids(labels).withColumn("trusted", F.lit(1))
    grams = (
        docs.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", word_hashes(F.col("words")).alias("hashes"))
        .join(F.broadcast(trusted), "doc_id", "left")
        .select("trusted", F.explode(ngram_buckets(F.col("hashes"), buckets)).alias("bucket"))
    )
    counted = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")).collect()
    corpus_total = sum(r["n"] for r in counted) + buckets
    trusted_total = sum(r["n_trusted"] for r in counted) + buckets
    if trusted_total == buckets:
        return [0.0] * buckets
    weights = [math.log(corpus_total / trusted_total)] * buckets
    for r in counted:
        weights[r["bucket"]] += math.log((r["n_trusted"] + 1) / (r["n"] + 1))
    return weights


def word_windows(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """One hash for each run of ``window`` consecutive words."""
    return F.when(
        F.size(hashes) >= window,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def covered_words(placed: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words lying in windows that occur at least twice.

    ``placed`` holds the windows as (hash, position) in order, so equal ones
    stand side by side; the gaps between the positions of the repeated ones
    tell how many words they cover together.
    """
    twice = F.filter(
        placed, lambda x, k: (F.get(placed, k - 1)["h"] == x["h"]) | (F.get(placed, k + 1)["h"] == x["h"])
    )
    return F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-window).alias("last")),
        lambda acc, s: F.struct((acc["n"] + F.least(F.lit(window), s - acc["last"])).alias("n"), s.alias("last")),
        lambda acc: acc["n"],
    )


def with_quality(docs: DataFrame, weights: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Each input row as struct ``doc`` beside its quality measures and verdict.

    Columns: ``doc``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``score``, ``base_failed``, ``kept``. A null text has no
    words and fails the length rule. Equal rows get equal results. The input's
    own columns stay inside ``doc``, so their names cannot clash.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    # One constant, folded before the plan runs, instead of thousands of literals.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    split = docs.select(F.struct(*docs.columns).alias("doc")).select(
        "doc", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")
    )
    hashed = split.select(
        "doc",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        word_hashes(F.col("words")).alias("hashes"),
    )
    measured = hashed.select(
        "*", word_windows(F.col("hashes")).alias("windows"), ngram_buckets(F.col("hashes"), len(weights)).alias("grams")
    )
    # Most documents repeat no window, and only the others have theirs sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    positions = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    scored = measured.select(
        "doc",
        "n_words",
        "word_chars",
        F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.when(repeats, F.sort_array(positions)).alias("placed"),
        (
            F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(table, b))
            / F.greatest(F.size("grams"), F.lit(1))
        ).alias("score"),
    )
    scored = scored.withColumn("n_repeat_words", F.coalesce(covered_words(F.col("placed")), F.lit(0).cast("bigint")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        "score",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= min_score)).alias("kept"),
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality measures and verdict of every document."""
    return with_quality(docs.select("doc_id", "text"), ngram_weights(docs, labels)).select("doc.doc_id", "*").drop("doc")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with the columns they came with."""
    judged = with_quality(docs, ngram_weights(docs, labels))
    # The optimizer would move a filter below the measures and compute them anew
    # wherever the verdict uses them; it leaves a generated row where it is.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")
