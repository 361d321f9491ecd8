"""Operators over the whole corpus: round trips and brute-force comparisons."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logweave.llm import line_templates, near_duplicates, packing, token_store, warc
from logweave.llm.tokens import tokenizer_path

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "", "l")]
ODD = [None, "", " ", "two  spaces", "line\n next", "<|endoftext|>", "Ünï 漢字 😀", "long " * 9000]


def docs(spark, texts, start=0):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, "doc_id long, text string, group string, id int")


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def whole_ids(name, text):
    return [*Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once(spark):
    rng = random.Random(1)
    texts = ODD + [prose(rng, rng.randint(1, 400)) for _ in range(40)]
    rows = packing.pack(docs(spark, texts), tokenizer_path("byte_bpe_50k.json"), size=256, group_docs=20).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = whole_ids("byte_bpe_50k.json", text), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["ids_crc32"] == crc(ids[at : at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(docs(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    free, want = [100] * 300, {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        at = next(b for b in range(300) if free[b] >= lengths[i])
        want[i] = (at, 100 - free[at])
        free[at] -= lengths[i]
    assert packing.first_fit_decreasing(lengths, 100) == [want[i] for i in range(300)]


def test_token_files_give_back_every_document(spark):
    rng = random.Random(3)
    texts = ODD + [prose(rng, rng.randint(1, 300)) for _ in range(30)]
    table = docs(spark, texts).orderBy("text")
    index = token_store.write_token_files(table, tokenizer_path("word_bpe_49k.json"))
    at = 0
    for r in sorted(token_store.read_documents(index).collect(), key=lambda r: r["doc_id"]):
        ids = whole_ids("word_bpe_49k.json", texts[r["doc_id"]])
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), crc(ids))
        at += len(ids)
    empty = token_store.write_token_files(docs(spark, []), tokenizer_path("word_bpe_49k.json"))
    assert token_store.read_documents(empty).count() == 0


@pytest.mark.parametrize("largest", [1, 255, 256, 70_000, 2**32 - 1])
def test_single_tokens_are_read_in_place(tmp_path, largest):
    rng = np.random.default_rng(4)
    ids = np.append(rng.integers(0, largest, 5000, dtype=np.uint32, endpoint=True) >> rng.integers(0, 17, 5000, dtype=np.uint32), largest).astype(np.uint32)
    with open(tmp_path / "ids", "wb") as out:
        token_store.write_codes(out, [7, None], [1000, 4001], ids)
    codes = token_store.Codes((tmp_path / "ids").read_bytes())
    assert (codes.all() == ids).all() and codes.doc_ids == [7, None] and list(codes.starts) == [0, 1000, 5001]
    assert all(codes.token(i) == ids[i] for i in range(0, 5001, 7)) and codes.token(5000) == largest


def test_archives_give_back_every_page(spark):
    html = {1: "<p>a", 2: "", 3: "<p>a", 4: None, 5: "x\r\n\r\ny 😀", 6: "<p>a", 7: "z" * 300_000}
    pages = spark.createDataFrame([(i, f"http://e.org/{i} \r\nx", h) for i, h in html.items()], "page_id long, url string, html string")
    index = warc.write_archives(pages)
    rows = {r["page_id"]: r for r in warc.read_records(index).collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        holder = max(k for k, v in html.items() if (v or "") == (h or ""))
        r = rows[i]
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("response", None, h or "") if holder == i else ("revisit", holder, None))
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 5")).collect()] == [5]
    assert warc.read_records(warc.write_archives(pages, min_bytes=5)).where("record_type = 'revisit'").count() == 0
    assert warc.read_records(warc.write_archives(pages.limit(0))).count() == 0


def test_ranges_join_neighbours_only():
    rows = [{"uri": u, "offset": o, "length": 10} for u, o in [("a", 0), ("a", 10), ("a", 10 + warc.MAX_GAP * 2), ("b", 20)]]
    assert [len(g) for g in warc.byte_ranges(rows)] == [2, 1, 1]


def near_copies(rng):
    """Made-up texts: unrelated ones, exact copies, and copies with some words changed."""
    texts = [prose(rng, 120) for _ in range(12)]
    base = texts[0].split()
    for k in range(40):
        words = list(base)
        for _ in range(k % 9):
            words[rng.randrange(120)] = f"new{rng.random()}"
        texts.append(" ".join(words))
    return texts + [texts[1], texts[1].upper(), "few words", "Few  words", " ".join(texts[2].split()[:60] + texts[3].split()[:60])]


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_are_those_that_comparing_all_pairs_finds(spark, size):
    texts = [None, "", " \n", *near_copies(random.Random(5))]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    table = docs(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.grouped(table, size=size).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}
    if size == 5:
        kept = near_duplicates.drop_copies(table)
        assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {i for i in got if find(i) == i}


def test_recurring_lines_stay_only_where_they_came_first(spark):
    rng = random.Random(6)
    own = [prose(rng, 25) for _ in range(6)]
    texts = [None, "", *[f"{own[k]}\nPosted by the team on day {k} of the year\nshort line" for k in range(5)], own[5]]
    table = docs(spark, texts)
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table).collect()}
    assert got == {0: None, 1: "", 2: texts[2], **{k + 2: f"{own[k]}\nshort line" for k in range(1, 5)}, 7: own[5]}
    copies = docs(spark, [own[0]] * 4)
    assert [r["doc_id"] for r in line_templates.drop_recurring_lines(copies).collect()] == [0]
    assert line_templates.drop_recurring_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [100, 3000])
def test_lines_with_common_field_values_recur_at_every_size(spark, n):
    rng = random.Random(7)
    names = rng.sample(WORDS, 150)
    # Made-up bylines.
    texts = [f"This article was written by {rng.choice(names)} for our readers and edited by {rng.choice(names)}" for _ in range(n)]
    assert [r["doc_id"] for r in line_templates.drop_recurring_lines(docs(spark, texts)).collect()] == [0]


def test_long_lines_recur_from_the_second_document_on(spark):
    rng = random.Random(8)
    passage, own = prose(rng, 60), [prose(rng, 25) for _ in range(4)]
    short, numbered = prose(rng, 20), [f"{prose(random.Random(9), 60)} {k}" for k in range(2)]
    texts = [f"{own[k]}\n{passage}\n{short}\n{numbered[k]}" for k in range(2)] + own[2:]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{own[1]}\n{short}\n{numbered[1]}", 2: own[2], 3: own[3]}


def test_lines_of_few_tokens_recur_by_their_text(spark):
    rng = random.Random(10)
    own = [prose(rng, 25) for _ in range(12)]
    # Made-up paragraphs without spaces, alike but for a number.
    same, other = "漢字仮名交文" * 8 + "2020年。", [f"漢字仮名交文第{k}回" * 5 for k in range(12)]
    texts = [f"{own[k]}\nAll rights reserved.\n}}\n{other[k]}" + f"\n{same}\nSee also" * (k < 3) for k in range(12)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], **{k: f"{own[k]}\n}}\n{other[k]}" + "\nSee also" * (k < 3) for k in range(1, 12)}}


def plain_recurring(texts):
    """Lines that each document loses, by the rule restated without Spark."""
    leaves, exact = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            tokens = tuple("<*>" if re.search("[0-9]", t) else t for t in line.split())
            words = sum(t.isalpha() for t in tokens)
            if words >= 8:
                leaves[len(tokens), tokens[:3]][tokens].add(i)
            elif words:
                exact[line].add(i)
    drop = defaultdict(set)
    for lines in leaves.values():
        seen = Counter()
        for tokens, where in lines.items():
            seen.update({place: len(where) for place in enumerate(tokens)})
        templates = defaultdict(list)
        for tokens in lines:
            counts = sorted((seen[place] for place in enumerate(tokens)), reverse=True)
            least = counts[math.ceil(0.8 * len(tokens)) - 1]
            fixed = frozenset(place for place in enumerate(tokens) if seen[place] >= least)
            if least >= 3 and sum(t.isalpha() for _, t in fixed) >= 8:
                templates[fixed].append(tokens)
        for members in templates.values():
            if sum(len(lines[t]) for t in members) >= 3:
                first = min(min(lines[t]) for t in members)
                for tokens in members:
                    for i in lines[tokens] - {first}:
                        drop[i].add(tokens)
    for line, where in exact.items():
        if len(where) >= (3 if len(line) >= 30 else 10):
            for i in where - {min(where)}:
                drop[i].add(line)
    return drop


def test_dropped_lines_follow_the_rule(spark):
    rng = random.Random(11)
    names, patterns = WORDS[:6], ["He was born in {}", "{} + {} = {}", "0.{} 1.{} {}", "The old {} of the town was built by {} for its people", "Posted by {} on day {} in the news of our town today", "All of it {}"]
    texts = []
    for _ in range(60):
        filled = [rng.choice(patterns).replace("{}", "%s") for _ in range(4)]
        texts.append("\n".join(line % tuple(rng.choice([*names, str(rng.randint(1, 99))]) for _ in range(line.count("%s"))) for line in filled))
    drop, lost = plain_recurring(texts), 0
    for r in line_templates.without_recurring_lines(docs(spark, texts)).select("doc.doc_id", "text").collect():
        kept = []
        for line in texts[r["doc_id"]].split("\n"):
            tokens = tuple("<*>" if re.search("[0-9]", t) else t for t in line.split())
            kept += [line] * (tokens not in drop[r["doc_id"]] and line not in drop[r["doc_id"]])
        assert r["text"] == "\n".join(kept)
        lost += len(texts[r["doc_id"]].split("\n")) - len(kept)
    assert lost > 30


def test_lines_built_alike_that_say_different_things_stay(spark):
    rng = random.Random(12)
    cities = rng.sample(WORDS, 20)
    # Made-up exercises, tables and sentences, one of each kind in every document.
    texts = [
        f"{k + 3} + {k + 8} = {2 * k + 11}\n0.{k} 1.{k} 2.{k} 3.{k} 4.{k}\nHe was born in {cities[k]}\n{cities[k]} {k} km {k + 1} km\n"
        f"Written by the staff of our daily news desk in {cities[-k]}"
        for k in range(20)
    ]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], **{k: texts[k].rpartition("\n")[0] for k in range(1, 20)}}


def test_few_results_of_the_tokenizer_are_kept_at_once(monkeypatch):
    from logweave.llm import tokens

    encoder = tokens.Encoder(tokenizer_path("byte_bpe_50k.json"))
    texts = ["one two", "", "three " * 50, "four", "five six"]
    whole = encoder.encode(texts)
    sizes = []

    class Watched:
        def encode_batch_fast(self, batch, add_special_tokens):
            sizes.append(len(batch))
            return inner.encode_batch_fast(batch, add_special_tokens=add_special_tokens)

    inner, encoder.tokenizer = encoder.tokenizer, Watched()
    monkeypatch.setattr(tokens, "CODED_CHARS", 100)
    assert encoder.encode(texts) == whole
    assert sizes == [3, 2]


def test_tokens_of_lines_are_passed_on_in_small_batches():
    # Made up: every line differs from the others in its first word.
    texts = [" ".join([f"{'abcdefgh'[t]}{'xyzw'[k % 4] * (1 + k // 4)}", *["some", "plain", "words"] * 333]) for t in range(8) for k in range(40)]
    rows = ["\n".join(texts[t * 40 : t * 40 + 40]) for t in range(8)]
    wanted = [[{"line": line_templates.digest(line), "n_docs": 1} for line in row.split("\n")] for row in rows]
    batch = pa.RecordBatch.from_pydict({"text": rows, "wanted": wanted})
    sizes = [b.num_rows for b in line_templates.placed_tokens(iter([batch]))]
    assert sum(sizes) == 8 * 40 * 1000
    assert max(sizes) <= 51_000  # one line more at most


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_and_as_in_their_text(monkeypatch, name):
    from logweave.llm import tokens

    # Made up: every letter of the plain alphabets, alone and in words, beside other scripts and composing marks.
    letters = [chr(c) for c in range(0x400) if chr(c).isalpha()]
    texts = [
        " ".join(letters),
        " ".join(f"na{c}Ve, x{c}{c}" for c in letters),
        "a <|endoftext|> b<|endoftext|>c it's e\u0301te\u0301 \u1100\u1161 I\u0307; 12a \u4f60\u597d. a.\nb \n c  d ",
        "", " ", ",", " ,", "a , b",
    ] + [f"w{'xyz'[k % 3] * (k % 7)} word{chr(97 + k % 26)}! again" for k in range(300)]
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "PART_BYTES", 500)
    encoder = tokens.Encoder(tokenizer_path(name))
    plain = [np.array([*c.ids, 1], "<u4").tobytes() for c in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode_all(pa.array(texts))) == plain

    given = []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda some: given.extend(some) or encode(some))
    list(encoder.encode_all(pa.array(["first some plain words, no more"])))
    assert given == ["first"]  # words of letters don't pass through the tokenizer's slower steps
