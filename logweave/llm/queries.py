"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    contamination,
    exchange_packing,
    html_text,
    licenses,
    line_templates,
    near_duplicates,
    packing,
    privacy,
    quality,
    token_store,
    warc,
)
from logweave.llm.tables import read_corpus
from logweave.llm.tokens import tokenizer_path


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its quality measures and whether it reads like trusted text."""
    report = quality.quality_report(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words and benchmark items that leaked into it."""
    hits = contamination.with_hits(
        read_corpus(spark, base_dir, "documents").select("doc_id", "text"), read_corpus(spark, base_dir, "benchmark")
    )
    return hits.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    return packing.pack(read_corpus(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def whole_document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 1024 ids as possible."""
    return exchange_packing.pack(read_corpus(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all texts as token files and reports per document what they hold."""
    index = token_store.write_token_files(read_corpus(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return token_store.read_documents(index)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the licences it names or carries notices of."""
    return licenses.license_report(read_corpus(spark, base_dir, "documents"))


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages as WARC files and reports per page the record read back."""
    index = warc.write_archives(read_corpus(spark, base_dir, "pages"))
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_corpus(spark, base_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its group of near copies by shingles of four words."""
    return near_duplicates.grouped(read_corpus(spark, base_dir, "documents"), size=4)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its personal data and the terms that disclose it."""
    found = privacy.find_personal_data(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))


    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint")

    base = F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    placed = F.concat(
        F.transform("found", lambda x, i: F.struct(x["start"].alias("start"), i.alias("i"), F.get(base, i).alias("span"))),
        F.transform(
            "terms",
            lambda x: F.struct(x["start"].alias("start"), F.lit(-1).alias("i"), F.concat_ws(":", F.lit("term"), x["start"], x["end"]).alias("span")),
        ),
    )
    return found.select(
        "doc_id",
        *[counted(kind).alias(f"n_{kind}") for kind in privacy.KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.sort_array(placed), lambda x: x["span"]), ",").alias("spans"),
    )


def recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its text without lines that recur across documents."""
    return line_templates.without_recurring_lines(read_corpus(spark, base_dir, "documents")).select(
        "doc.doc_id", "text", "n_lines", "n_dropped"
    )
