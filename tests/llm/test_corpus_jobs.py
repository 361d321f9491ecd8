"""Corpus jobs over folders of tables, and the first stage from documents to sequences."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from logweave.llm import queries
from logweave.llm.tables import read_corpus

WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "er", "ist", "o", "ul")]
DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def write_tables(spark, folder, texts, items=()):
    """Documents numbered from 0, and benchmark items numbered from 8 on."""
    rows = [(i, t, "en", "x", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_DDL).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items, 8)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_leaked_items_are_those_that_comparing_all_windows_finds(spark, tmp_path):
    rng = random.Random(21)
    items = [prose(rng, 14), prose(rng, 30), "Few words", "", None, prose(rng, 10)]
    passage = " ".join(items[1].split()[5:18])
    texts = [None, "", "?!", items[0].upper(), f"{prose(rng, 9)}, {passage}; {items[5]} é", "so few-words here", prose(rng, 50), passage[:20]]
    rows = queries.benchmark_contamination(spark, write_tables(spark, tmp_path, texts, items)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, hit, names = folded(texts[r["doc_id"]]), set(), set()
        for name, item in enumerate(items, 8):
            w = folded(item)
            for at in range(max(1, len(w) - 9) if w else 0):
                window = w[at : at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(name))
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), len(hit), len(names), bool(hit))
        assert r["items_sha256"] == sha256(sorted(names))


def test_quality_stage_keeps_the_columns_and_part_of_the_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_corpus(spark, folder, "documents")
    kept = STAGES["quality rules"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()


@pytest.mark.parametrize("job", [queries.benchmark_contamination, queries.personal_data, queries.recurring_lines])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(spark, tmp_path, [])).count() == 0
