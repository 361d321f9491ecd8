"""Benchmark contamination: test questions and answers that leaked into the corpus.

All runs of ``WINDOW`` consecutive benchmark words go into one Aho-Corasick
automaton over word numbers. Each document is then read once, whatever the
number of benchmark items, and every hit maps back to character positions of
the original text. Documents never leave their partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

WINDOW = 10
# Benchmark text per automaton, in bytes. It bounds what is sent to the
# executors; a larger benchmark is split and the corpus scanned once per part.
PART_BYTES = 1_000_000

# Letters A-Z in lower case; digits, a-z and everything beyond ASCII stay; the
# rest separates words. UTF-8 keeps ASCII bytes apart from all others.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HIT_DDL = "n_words BIGINT, n_hit BIGINT, items ARRAY<STRING>, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"


def fold_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


class Windows:
    """The automaton over one part of the benchmark."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in fold_words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, names in owners.items():
            self.automaton.add_word(key, (len(key), names))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges (end exclusive) that benchmark windows cover, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if self.empty or not words:
            return ranges, items
        found = [
            (end + 1 - length, end + 1, names)
            for end, (length, names) in self.automaton.iter(tuple(map(self.number.get, words, repeat(0))))
        ]
        for start, end, names in sorted(found, key=lambda x: x[:2]):
            items |= names
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
            else:
                ranges.append((start, end))
        return ranges, items


def scanner(items: list[tuple[str, str]], window: int):
    """Column function that finds one part of the benchmark in a text."""

    @F.pandas_udf(HIT_DDL)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(items, window)
        for batch in texts:
            rows = []
            for text in batch:
                words = fold_words(text)
                ranges, names = windows.hits(words)
                starts, ends = [], []
                if ranges:
                    places = [m.span() for m in ORIGINAL_WORD.finditer(text)]
                    starts = [places[a][0] for a, _ in ranges]
                    ends = [places[b - 1][1] for _, b in ranges]
                rows.append((len(words), sum(b - a for a, b in ranges), sorted(names), starts, ends))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "starts", "ends"])

    return scan


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[list[tuple[str, str]]]:
    """The benchmark's items in parts of about ``part_bytes`` text each.

    Items without an id or text can't be named or found, and are left out.
    The items of one part are what is held in memory at a time.
    """
    usable = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), "text"
    )
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    return [
        [(r["item"], r["text"]) for r in usable.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == k).collect()]
        for k in range(parts)
    ] or [[]]


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each input row as struct ``doc`` beside what of the benchmark it holds.

    ``n_words``; ``items``, the ids of items found, as sorted strings; ``spans``,
    the hit character ranges (start, end exclusive), one set per benchmark part;
    ``n_hit``, the words in them. A null or empty text has no words and no hits.
    """
    out = docs.select(F.struct(*docs.columns).alias("doc"))
    parts = benchmark_parts(benchmark, part_bytes)
    for k, items in enumerate(parts):
        out = out.select("*", scanner(items, window)(F.col("doc.text")).alias(f"part{k}"))
    spans = F.flatten(F.array(*[F.arrays_zip(f"part{k}.starts", f"part{k}.ends") for k in range(len(parts))]))
    hit = F.col("part0.n_hit") if len(parts) == 1 else covered_words(F.col("doc.text"), spans)
    return out.select(
        "doc",
        F.col("part0.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f"part{k}.items" for k in range(len(parts))])))).alias("items"),
        spans.alias("spans"),
    )


@F.pandas_udf(LongType())
def covered_words(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Words inside any of the given character ranges; ranges may overlap."""
    counts = []
    for text, ranges in zip(texts, spans, strict=True):
        inside = [(r["starts"], r["ends"]) for r in ranges]
        counts.append(
            sum(any(a <= m.start() < b for a, b in inside) for m in ORIGINAL_WORD.finditer(text)) if inside else 0
        )
    return pd.Series(counts, dtype="int64")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no part of the benchmark, with the columns they came with."""
    return with_hits(docs, benchmark).where("n_hit = 0").select("doc.*")
