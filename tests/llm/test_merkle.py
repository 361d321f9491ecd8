"""The manifest against a tree built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logweave.llm import merkle

DDL = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(nodes, way=None):
    """Root of ``nodes``; ``way`` maps each node to the siblings met so far and the place in the level."""
    way = {i: ([], i) for i in range(len(nodes))} if way is None else way
    while len(nodes) > 1:
        for siblings, at in way.values():
            siblings += [n for i, n in enumerate(nodes) if i // 3 == at // 3 and i != at]
        way.update({k: (s, at // 3) for k, (s, at) in way.items()})
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], {k: s for k, (s, _) in way.items()}


def plain_manifest(rows):
    """Per document: leaf, subroot, root and digest of its siblings."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    out, subroots = {}, []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        subroot, siblings = plain_root([plain_leaf(r) for r in mine])
        subroots.append((subroot, [(r, siblings[i]) for i, r in enumerate(mine)]))
    root, above = plain_root([s for s, _ in subroots])
    for i, (subroot, members) in enumerate(subroots):
        for row, siblings in members:
            out.setdefault(row[0], []).append((plain_leaf(row), subroot, root, sha("".join(siblings + above[i]))))
    return out


# Invented documents of sources of very different size.
def random_docs(seed, n):
    rng = random.Random(seed)
    sources = ["big"] * 40 + [None, "", "Ä", "é", "a", "b", "c", "d", "e", "f", "g", "one"]
    return [
        (i, rng.choice(sources), rng.choice(["en", None]), rng.choice([None, 5]), rng.choice([None, "", "ü\nx", f"text {i}\nnext"]))
        for i in rng.sample(range(10 * n), n)
    ]


@pytest.mark.parametrize(("n", "stride"), [(1, 4), (2, 1), (300, 1), (300, 2), (700, 4)])
def test_digests_and_proofs_equal_those_of_a_whole_tree(spark, n, stride):
    rows = random_docs(n, n)
    docs = spark.createDataFrame(rows, DDL)
    checked = merkle.verify(docs, merkle.build(docs, stride=stride)).collect()
    assert {r["doc_id"]: [(r["leaf"], r["subroot"], r["root"], r["proof_sha256"])] for r in checked} == plain_manifest(rows)
    assert len(checked) == n and all(r["verified"] and r["folded_root"] == r["root"] for r in checked)


def test_changed_and_missing_documents_fail(spark):
    docs = spark.createDataFrame(random_docs(3, 120), DDL)
    manifest = merkle.build(docs)
    changed = docs.where("doc_id % 5 != 0").withColumn("text", F.expr("IF(doc_id % 5 = 1, text || '!', text)"))
    for r in merkle.verify(changed.union(docs.limit(1).withColumn("doc_id", F.lit(-1))), manifest).join(docs, "doc_id").collect():
        missing = r["doc_id"] % 5 == 0
        assert r["verified"] == (not missing and (r["doc_id"] % 5 != 1 or r["text"] is None))
        assert (r["folded_root"] is None) == missing


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "s", None, None, "a"), (None, "s", None, None, "a"), (4, "s", "en", 1, "b"), (4, "s", "en", 1, "c"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DDL)
    checked = merkle.verify(docs, merkle.build(docs)).collect()
    found = {}
    for r in checked:
        found.setdefault(r["doc_id"], []).append((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in plain_manifest(rows).items()}
    assert all(r["verified"] for r in checked)
    empty = docs.limit(0)
    assert merkle.verify(empty, merkle.build(empty)).count() == 0
