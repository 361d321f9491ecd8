"""Personal data in texts, and the words around it that give it away.

Patterns find the entities themselves. A second step is information-theoretic:
over the whole corpus it counts which terms stand near which entity. A term
whose presence tells nearly as much about an entity as naming it would (its
pointwise mutual information reaches a share of the entity's information
content) discloses it, even with the entity masked. Such terms are generalised,
or removed where they give the entity away completely, wherever they stand in a
document that holds the entity.

Texts are read once. What is grouped and joined afterwards are short rows of
places, never texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Patterns start only where a match can begin, so long runs are read once.
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

# Characters on either side of an entity in which terms are counted.
CONTEXT_CHARS = 60
# Documents in which a term must stand near an entity before it can disclose it.
MIN_SUPPORT = 3
# Shares of an entity's information content from which a term is generalised or removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95

FOUND_DDL = (
    "found ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, "
    "near ARRAY<STRUCT<entity: STRING, around: BIGINT, term: STRING, start: BIGINT, end: BIGINT>>, "
    "entities ARRAY<STRING>, terms ARRAY<STRING>, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Name, "@" and a host with a dot, found from each "@" outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, by start and then kind."""
    out = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37:  # 19 digits with 18 separators
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def terms_near(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, str, int, int]]:
    """The whole words around each entity and outside all others.

    Entity, a number for its surroundings, term, start and end. Copies of a
    passage share the number.
    """
    out = []
    for k, (_, start, end) in enumerate(found):
        a, b = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
        while a and a < start and text[a - 1].isalnum() and text[a].isalnum():
            a += 1
        while b < len(text) and b > end and text[b - 1].isalnum() and text[b].isalnum():
            b -= 1
        around = zlib.crc32(text[a:b].encode("utf-8", "replace"))
        close = [x for x in found[max(0, k - 20) : k + 20] if x[1] < b and a < x[2]]
        for m in WORD.finditer(text, a, b):
            if not any(x < m.end() and m.start() < y for _, x, y in close):
                out.append((text[start:end].lower(), around, m[0].lower(), *m.span()))
    return out


def terms_outside(text: str, found: list[tuple[str, int, int]]) -> tuple[list[str], list[int], list[int]]:
    """All words outside the entities: terms, starts and ends."""
    terms, starts, ends = [], [], []
    k = covered = 0
    for m in WORD.finditer(text):
        while k < len(found) and found[k][1] < m.end():
            covered = max(covered, found[k][2])
            k += 1
        if m.start() >= covered:
            terms.append(m[0].lower())
            starts.append(m.start())
            ends.append(m.end())
    return terms, starts, ends


def finder():
    """Column function for a text's entities, the terms near them and, where it has any, all its terms."""

    @F.pandas_udf(FOUND_DDL)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = entities(text) if text else []
                rows.append((
                    [dict(zip(("kind", "start", "end"), x, strict=True)) for x in found],
                    [dict(zip(("entity", "around", "term", "start", "end"), x, strict=True)) for x in terms_near(text, found)]
                    if found
                    else [],
                    sorted({text[a:b].lower() for _, a, b in found}),
                    *(terms_outside(text, found) if found else ([], [], [])),
                ))
            yield pd.DataFrame(rows, columns=["found", "near", "entities", "terms", "starts", "ends"])

    return find


def disclosing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``term`` that disclose, with their ``share``.

    ``share`` is the pointwise mutual information of the two over the entity's
    information content: 1 when the term occurs only near the entity. All
    documents count, and only words that stand near an entity in enough
    different surroundings are weighed.
    """
    together = near.groupBy("entity", "term").agg(
        F.countDistinct("row").alias("n_both"), F.countDistinct("around").alias("support")
    )
    together = together.where(F.col("support") >= MIN_SUPPORT)
    with_entity = near.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    with_term = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(float(docs.count()))
    weighed = (
        together.join(with_entity, "entity")
        .join(with_term, "term", "left")
        .withColumn("n_term", F.greatest("n_term", "n_both"))
    )
    information = F.log(total / F.col("n_entity"))
    mutual = F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return (
        weighed.where(information > 0)
        .select("entity", "term", (mutual / information).alias("share"))
        .where(F.col("share") >= GENERALISE_FROM)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Entities and disclosing terms of every document.

    ``doc_id``; ``found``, the entities by start and kind; ``terms``, the
    words that disclose one of them by start, each with the ``action`` it calls
    for, ``generalise`` or ``remove``. Positions count characters; ends are
    exclusive. A null or empty text has neither. Every row is judged on its
    own, also rows that share a ``doc_id``.
    """
    rows = materialize(
        docs.select("doc_id", finder()(F.col("text")).alias("f"))
        .select("doc_id", "f.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "entities",
    )
    near = rows.select("row", F.explode("near").alias("n")).select("row", "n.*")
    action = F.when(F.max("share") >= REMOVE_FROM, "remove").otherwise("generalise")
    words = rows.select("row", F.explode(F.arrays_zip("terms", "starts", "ends")).alias("w")).select(
        "row", F.col("w.terms").alias("term"), F.col("w.starts").alias("start"), F.col("w.ends").alias("end")
    )
    terms = (
        words.join(disclosing_terms(docs, near), "term")
        .join(rows.select("row", F.explode("entities").alias("entity")), ["row", "entity"])
        .groupBy("row", "start", "end")
        .agg(action.alias("action"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "action"))).alias("terms"))
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,action:string>>")
    return rows.select("row", "doc_id", "found").join(terms, "row", "left").select("doc_id", "found", F.coalesce("terms", none).alias("terms"))


@F.pandas_udf(StringType())
def masked(texts: pd.Series, found: pd.Series, terms: pd.Series) -> pd.Series:
    """Texts with entities replaced by their kind and disclosing terms generalised or removed."""
    out = []
    for text, entity_rows, term_rows in zip(texts, found, terms, strict=True):
        if text is None or entity_rows is None:
            out.append(text)
            continue
        marks = [(r["start"], r["end"], f"[{r['kind']}]") for r in entity_rows]
        marks += [(r["start"], r["end"], "[word]" if r["action"] == "generalise" else "") for r in term_rows]
        parts, done = [], 0
        for start, end, mark in sorted(marks):
            if start >= done:  # of overlapping entities the first one names the place
                parts += [text[done:start], mark]
            done = max(done, end)
        out.append("".join(parts) + text[done:])
    return pd.Series(out, dtype=object)


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked, with the columns they came with.

    Rows need distinct ids; a row without one is left as it is.
    """
    places = find_personal_data(docs.select("doc_id", "text")).where("size(found) > 0 AND doc_id IS NOT NULL")
    places = places.select(F.col("doc_id").alias("__id"), F.struct("found", "terms").alias("__places"))
    changed = docs.join(places, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    return changed.withColumn("text", masked("text", "__places.found", "__places.terms")).drop("__places")
