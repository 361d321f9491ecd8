"""Boilerplate lines, found as recurring templates.

Lines are parsed by a tree of fixed depth, as in log parsing: first by their
number of tokens, then by their leading tokens. Lines that end up in one leaf
are compared place by place. All instances of a template share its fixed
tokens, so these are more frequent at their places than what fills its variable
fields, however large the corpus is. A line's template is therefore the wanted
share of its tokens, the most frequent ones. A template that recurs across
documents is dropped from all of them but the first.

Only several words in common make lines instances of one template. Sums, rows of
numbers and short sentences, which differ in what they say though they are built
alike, have none. Such lines recur by their exact text alone: short ones from
more documents on, others, such as paragraphs in scripts without spaces, like a
template. Lines without a letter are left alone. A long line can't be the same in
two documents by chance and recurs from the second one on.

A leaf is never gathered anywhere: its places are counted one by one, and lines
travel as hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.session import materialize

# Leading tokens on the way to a leaf.
DEPTH = 3
# Fixed words, tokens with a letter, that a template has at least.
MIN_WORDS = 8
# Documents that make a template a recurring one.
MIN_DOCS = 3
# Share of a line's tokens that belong to the template at least.
MIN_CONSTANT = 0.8

# Tokens or characters of a long line, and documents that make its exact text recur.
LONG_TOKENS = 50
LONG_CHARS = 300
LONG_DOCS = 2
# Characters from which a line of few tokens isn't short, and documents that make
# a short one recur: it can be the same by chance.
MIN_CHARS = 30
SHORT_DOCS = 10

FIELD = "<*>"
# Words with a digit are variable fields from the start.
NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
LETTER = regex.compile(r"\p{L}")
# Reads no further than the words that a template needs.
WORDS_ENOUGH = regex.compile(rf"(?:\P{{L}}*+\p{{L}}[^ ]*+){{{MIN_WORDS}}}")

# Tokens from which a batch of them is passed on, at about 200 bytes each while it is built.
PLACED_TOKENS = 50_000

LINE_DDL = "leaf BIGINT, line BIGINT, n_tokens INT, needed INT"
TOKEN_DDL = "leaf BIGINT, line BIGINT, n_docs BIGINT, place INT, token BIGINT, word BOOLEAN"


def digest(text: str) -> int:
    """A hash that is never negative, so that it fits a signed column."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def exact(bare: str) -> int:
    """Hash of a line's text, never that of its tokens."""
    return digest(f"text\n{bare}")


def leaf(tokens: list[str]) -> int:
    return digest(f"{len(tokens)} {' '.join(tokens[:DEPTH])}")


def token_lines(text: str) -> Iterator[tuple[str, list[str], str]]:
    """Each line without surrounding blanks, its tokens with numbered words masked, and these as text."""
    for line, masked in zip(text.split("\n"), NUMBERED.sub(FIELD, text).split("\n"), strict=True):
        tokens = masked.split()
        yield line.strip(" \t\r"), tokens, " ".join(tokens)


def docs_for_exact(bare: str, n_tokens: int, templated: bool) -> int:
    """Documents that make a line's exact text recur, 0 where it doesn't count."""
    if n_tokens >= LONG_TOKENS or len(bare) >= LONG_CHARS:
        return LONG_DOCS
    if templated or not LETTER.search(bare):
        return 0
    return MIN_DOCS if len(bare) >= MIN_CHARS else SHORT_DOCS


def counted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document's lines are counted by, once per document.

    A line with words enough for a template gives its leaf and tokens
    (``needed`` 0), one whose exact text can recur gives that.
    """
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column("text")):
            keys = set()
            for bare, tokens, joined in token_lines(text.as_py()):
                if not tokens:
                    continue
                templated = WORDS_ENOUGH.match(joined) is not None
                if templated:
                    keys.add((leaf(tokens), digest(joined), len(tokens), 0))
                if needed := docs_for_exact(bare, len(tokens), templated):
                    keys.add((0, exact(bare), len(tokens), needed))
            found.extend(keys)
            rows.extend([row] * len(keys))
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
            ["doc_id", "leaf", "line", "n_tokens", "needed"],
        )


@lru_cache(100_000)
def token_key(token: str) -> tuple[int, bool]:
    return digest(token), LETTER.search(token) is not None


def placed_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of the wanted lines of each text, one row per place.

    A batch of texts has hundreds of tokens a text, so these leave in batches of their own.
    """
    schema = pa.schema([
        ("leaf", pa.int64()), ("line", pa.int64()), ("n_docs", pa.int64()), ("place", pa.int32()), ("token", pa.int64()), ("word", pa.bool_())
    ])

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    found = []
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted"), strict=True):
            counts = {x["line"]: x["n_docs"] for x in wanted.as_py()}
            for _, tokens, joined in token_lines(text.as_py()):
                line = digest(joined)
                if n_docs := counts.pop(line, None):
                    at = leaf(tokens)
                    found.extend((at, line, n_docs, place, *token_key(token)) for place, token in enumerate(tokens))
                    if len(found) >= PLACED_TOKENS:
                        yield as_batch(found)
                        found = []
    yield as_batch(found)


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop, per document: ``doc_id`` and ``drop``, hashes of their tokens or exact text.

    Rows without an id or text take no part. Rows that share an id count as one
    document.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(LINE_DDL)])
    counted = materialize(texts.mapInArrow(counted_lines, schema), "lines")
    lines = counted.where("needed = 0").drop("needed")
    repeated = counted.where("needed > 0").select("doc_id", "line", "needed")

    # Copies are counted first, so that a frequent line is one row when its leaf comes together.
    once = materialize(
        lines.groupBy("leaf", "line").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens")
        ),
        "lines",
    )
    crowded = once.groupBy("leaf").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= MIN_DOCS).select("leaf")
    distinct = once.join(crowded, "leaf")
    # The tokens of a line are read again from the first document that has it.
    wanted = distinct.groupBy("doc_id").agg(F.collect_list(F.struct("line", "n_docs")).alias("wanted"))
    # Rows that share an id are numbered in the order the join leaves them in, without a sort of their own.
    copies = Window.partitionBy("doc_id").orderBy("doc_id")
    first_rows = texts.join(wanted, "doc_id").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    tokens = materialize(first_rows.select("text", "wanted").mapInArrow(placed_tokens, TOKEN_DDL), "tokens")
    # A token in fewer documents than a template needs can't belong to one.
    frequent = tokens.groupBy("leaf", "place", "token").agg(F.sum("n_docs").alias("seen")).where(F.col("seen") >= MIN_DOCS)
    n_fixed = F.ceil(MIN_CONSTANT * F.col("n_tokens")).cast("int")
    # Equally frequent tokens are taken or left together, so that their order doesn't matter.
    fixed = F.filter("ranked", lambda x: x["seen"] >= F.get("ranked", n_fixed - 1)["seen"])
    template = F.struct(
        F.xxhash64(F.transform("fixed", lambda x: x["token"])).alias("template"),
        F.size(F.filter("fixed", lambda x: x["word"])).alias("words"),
    )
    templates = (
        tokens.join(frequent, ["leaf", "place", "token"])
        .groupBy("leaf", "line")
        .agg(F.collect_list(F.struct("seen", F.xxhash64("place", "token").alias("token"), "word")).alias("ranked"))
        .join(distinct, ["leaf", "line"])
        .where(F.size("ranked") >= n_fixed)
        .withColumn("ranked", F.sort_array("ranked", asc=False))
        .select("leaf", "line", "n_docs", "doc_id", fixed.alias("fixed"))
        # A plain filter would be moved below the sorting and sort anew for every token.
        .select("leaf", "line", "n_docs", "doc_id", F.explode(F.filter(F.array(template), lambda x: x["words"] >= MIN_WORDS)).alias("found"))
        .select("leaf", "line", "n_docs", "doc_id", "found.template")
    )
    first = (
        templates.groupBy("leaf", "template")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        .where(F.col("n_docs") >= MIN_DOCS)
        .select("leaf", "template", "first_doc")
    )
    recurring = templates.select("leaf", "line", "template").join(first, ["leaf", "template"])
    first_exact = (
        repeated.groupBy("line", "needed")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        .where(F.col("n_docs") >= F.col("needed"))
        .select("line", "first_doc")
    )
    found = [lines.join(recurring, ["leaf", "line"]), repeated.join(first_exact, "line")]
    later = [x.where("doc_id <> first_doc").select("doc_id", "line") for x in found]
    return later[0].union(later[1]).groupBy("doc_id").agg(F.collect_set("line").alias("drop"))


@F.pandas_udf(StructType().add("text", "string").add("n_dropped", "long"))
def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    """Texts without the lines to drop; null where there are none to drop."""
    rows = []
    for text, drop in zip(texts, drops, strict=True):
        if drop is None:
            rows.append((None, 0))
            continue
        gone = set(drop.tolist())
        lines = text.split("\n")
        kept = [
            line
            for line, (bare, _, joined) in zip(lines, token_lines(text), strict=True)
            if digest(joined) not in gone and exact(bare) not in gone
        ]
        rows.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_dropped"])


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """Each input row as struct ``doc``, its ``text`` without recurring lines, ``n_lines`` and ``n_dropped``.

    Rows that nothing is dropped from keep their text as it is, null included.
    Rows without an id keep all lines. Rows that share an id count as one
    document and lose the same lines. An empty table gives no rows.
    """
    found = recurring_lines(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "id")
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(found, F.col("doc.doc_id") == F.col("id"), "left")
    # Only texts that lose lines are sent to Python.
    drop = F.when(F.col("doc.text").isNotNull(), F.col("drop"))
    text = F.when(drop.isNotNull(), F.col("doc.text"))
    breaks = F.length("doc.text") - F.length(F.replace("doc.text", F.lit("\n"), F.lit("")))
    return joined.select("doc", cut(text, drop).alias("cut")).select(
        "doc",
        F.coalesce("cut.text", "doc.text").alias("text"),
        F.coalesce(breaks + 1, F.lit(0)).cast("bigint").alias("n_lines"),
        F.col("cut.n_dropped").alias("n_dropped"),
    )


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without their recurring lines, with the columns they came with.

    A document that consisted of nothing else is dropped: all of it stands in
    earlier ones.
    """
    cleaned = without_recurring_lines(docs).where(r"n_dropped = 0 OR text RLIKE '\\S'")
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
