"""Whole-document packing: every id placed once, and the search against an exhaustive one."""

import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from logweave.llm import exchange_packing as packing
from logweave.llm.tokens import tokenizer_path
from tests.llm.test_corpus_operators import ODD, crc, docs, prose, whole_ids

BYTES = "byte_bpe_50k.json"


def ids_of(text):
    return [*whole_ids(BYTES, text)[:-1], 2]


def test_every_id_lies_in_one_piece_and_only_long_documents_are_cut(spark):
    rng = random.Random(4)
    texts = ODD + [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    rows = packing.pack(docs(spark, texts), tokenizer_path(BYTES), size=128, group_docs=25).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = ids_of(text), 0
        mine = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(-(-len(ids) // 128)))
        for r in mine:
            assert r["start"] == at and r["ids_crc32"] == crc(ids[at : at + r["length"]])
            assert r["piece"] == 0 or r["length"] == 128
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))]).tolist()
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 128


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    assert packing.pack(docs(spark, []), tokenizer_path(BYTES)).count() == 0
    rows = [(None, "one two")] * 3 + [(7, "one two")] * 2
    repeated = spark.createDataFrame(rows, "doc_id long, text string")
    placed = packing.pack(repeated, tokenizer_path(BYTES), size=64).collect()
    assert len(placed) == 5 and len({(r["sequence_id"], r["offset"]) for r in placed}) == 5


def fewest(lengths, size):
    """Fewest sequences for a handful of loads, by trying every subset."""
    full = (1 << len(lengths)) - 1

    @lru_cache(maxsize=None)
    def best(left):
        if not left:
            return 0
        found, sub = len(lengths), left
        while sub:
            if sum(n for i, n in enumerate(lengths) if sub >> i & 1) <= size:
                found = min(found, 1 + best(left ^ sub))
            sub = (sub - 1) & left
        return found

    return best(full)


def test_small_groups_come_close_to_the_fewest_sequences():
    rng = random.Random(2)
    over = 0
    for _ in range(60):
        lengths = [rng.randint(1, 60) for _ in range(8)]
        packed = packing.pack_loads(np.array(lengths), 64)
        assert sorted(x for b in packed for x in b) == list(range(8))
        assert all(sum(lengths[x] for x in b) <= 64 for b in packed)
        over += len(packed) - fewest(tuple(lengths), 64)
    assert over <= 2


def squares(bins, lengths):
    return sum(sum(lengths[x] for x in b) ** 2 for b in bins)


@pytest.mark.parametrize(
    ("bins", "lengths"),
    [
        ([[0, 1], [2]], [5, 4, 1]),  # one moves
        ([[0], [1, 2], [3]], [6, 5, 3, 2]),  # one for one
        ([[0, 1], [2, 3], [4, 5]], [3, 3, 5, 4, 6, 3]),  # two for one
    ],
)
def test_each_step_makes_the_squared_fills_grow(bins, lengths):
    search = packing.Exchange([list(b) for b in bins], np.array(lengths), 10)
    before = squares(search.bins, lengths)
    stepped = [at for at in range(len(bins)) if search.bins[at] and search.step(at)]
    assert stepped and squares(search.bins, lengths) > before


def test_search_empties_sequences_that_best_fit_leaves():
    lengths = np.random.default_rng(0).integers(200, 300, 1000)
    start = packing.best_fit_decreasing(lengths, 1024)
    assert len(packing.Exchange(start, lengths, 1024).run()) < 0.95 * len(start)
