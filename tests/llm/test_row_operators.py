"""Operators that judge each row on its own, against plain readings of their rules."""

import re
from collections import Counter

import pytest

from logweave.llm import contamination, html_text, licenses, privacy, quality

DOCS = "doc_id long, text string, kept string, n_words int"  # with names the operators use themselves
PROSE = "the cat sat on the mat and looked at the moon over the old town while rain fell on warm roofs"

# Invented sentences in languages without stop words in the list.
RUSSIAN = "Старый город стоял на холме над рекой, и каждое утро туман медленно поднимался к его стенам."
CHINESE = "老城坐落在河边的小山上，每天早晨雾气都会慢慢升到城墙边，然后在阳光下散去。"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "one", "Ünï çødé 漢字 😀", "word " * 30_000, PROSE, PROSE]


def test_quality_measures_match_a_plain_count(spark):
    texts = [*ODD, "a b c d e f a b c d e g", "x y\nx y\n\nx y\n#$ %", "a a a a a a a a a a a"]
    labels = spark.createDataFrame([(6, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality.quality_report(docs(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {p for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_quality_tells_trusted_text_from_junk_it_has_not_seen(spark):
    words = PROSE.split()
    good = [" ".join(words[k:] + words[:k]) for k in range(20)]
    junk = [" ".join(f"{w}$$${k}" for w in words) for k in range(20)]
    table = docs(spark, good + junk)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(16)], "doc_id long, quality int, toxic int")
    weights = quality.ngram_weights(table, labels, buckets=1024)  # few texts can't fill more
    judged = quality.with_quality(table, weights)
    assert {r["doc"]["doc_id"] for r in judged.collect() if r["kept"]} == set(range(20))
    none = quality.keep_good(table.limit(0), labels.limit(0))
    assert none.columns == table.columns and none.count() == 0


def test_contamination_marks_words_of_benchmark_windows(spark):
    item = " ".join(f"w{i}" for i in range(14))
    bench = spark.createDataFrame([(1, item), (2, "short answer"), (3, None), (4, " "), (None, PROSE)], "item_id long, text string")
    texts = [*ODD, f"Before, {item.upper().replace(' ', ' - ')}! after", "a SHORT, answer; short answer", " ".join(item.split()[3:13]), " ".join(item.split()[:9])]
    for part_bytes in (contamination.PART_BYTES, 20):  # one automaton, or one per few items
        rows = {r["doc"]["doc_id"]: r for r in contamination.with_hits(docs(spark, texts), bench, part_bytes=part_bytes).collect()}
        n = len(ODD)
        assert [(rows[i]["n_hit"], rows[i]["items"]) for i in range(n, n + 4)] == [(14, ["1"]), (4, ["2"]), (10, ["1"]), (0, [])]
        assert all(rows[i]["n_hit"] == 0 for i in range(n))
        (span,) = rows[n]["spans"]
        assert texts[n][span["starts"] : span["ends"]].lower().split(" - ") == item.split()
    clean = contamination.drop_contaminated(docs(spark, texts), bench)
    assert clean.columns == docs(spark, []).columns and clean.count() == n + 1


def test_license_phrases_and_notices(spark):
    texts = [*ODD, "Released under the MIT License.", "mit license MIT-license", "Licensed under CC BY-NC 4.0", "admit license, the smit license",
             "x " * 100 + "redistribution and use in source and binary forms with or without modification are permitted"]
    rows = {r["doc_id"]: r for r in licenses.license_report(docs(spark, texts)).collect()}
    n = len(ODD)
    assert len(rows) == len(texts)
    assert [(rows[i]["n_base"], rows[i]["first_word"], rows[i]["last_word"], rows[i]["labels"]) for i in range(n, n + 5)] == [
        (1, 3, 3, "mit"), (2, 0, 2, "mit"), (1, 2, 2, "cc-by,cc-by-nc"), (0, None, None, ""), (0, None, None, "bsd")]
    assert all(rows[i]["labels"] == "" and rows[i]["score"] == 0 for i in range(n))


def test_license_join_finds_what_comparing_all_blocks_finds(spark):
    templates = [("a", "alpha beta gamma delta epsilon"), ("b", "beta gamma zeta eta theta iota kappa"), ("c", "omega")]
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa omega other".split()
    texts = [" ".join(w for k, w in enumerate(words) if (i * 2654435761 >> k) & 3) for i in range(60)]
    got = {(r["doc_id"], r["label"]) for r in licenses.notice_matches(docs(spark, texts), templates, 0.6).collect()}
    want = {(i, label) for i, t in enumerate(texts) for label, text in templates
            if len(set(t.split()) & set(text.split())) >= 0.6 * len(set(text.split())) - 1e-9}
    assert got == want and want


def test_personal_data_and_what_discloses_it(spark):
    # Made-up addresses and numbers.
    person = "ann.lee@mail.example.com"
    texts = [*ODD, *[f"{w} {w}x visit {w} falconer {person} {w}y soon {w}" for w in ("red", "blue", "green", "grey")],
             "card 4556737586899855, ip 10.0.0.256 and 10.0.0.25, call +1 (988) 555-2485", "visit soon", "a@b a@b.c@d.ef"]
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(docs(spark, texts)).collect()}
    n = len(ODD)
    for i in range(n, n + 4):
        assert [texts[i][x["start"] : x["end"]] for x in rows[i]["found"]] == [person]
        assert "falconer" in [texts[i][x["start"] : x["end"]] for x in rows[i]["terms"]]
    assert [x["kind"] for x in rows[n + 4]["found"]] == ["card", "ip", "phone"]
    assert all(not rows[i]["found"] and not rows[i]["terms"] for i in [*range(n), n + 5])
    masked = {r["doc_id"]: r["text"] for r in privacy.sanitise(docs(spark, texts)).collect()}
    assert person not in masked[n] and "falconer" not in masked[n] and masked[6] == PROSE and masked[0] is None


def test_disclosing_terms_are_marked_in_the_whole_document(spark):
    # Made-up address.
    person = "ann.lee@mail.example.com"
    texts = [f"Falconer {PROSE} {w} falconer {person} {w}x {PROSE} falconer" for w in ("red", "blue", "green", "grey")]
    table = docs(spark, [*texts, *[PROSE] * 20])
    for r in privacy.find_personal_data(table).where("doc_id < 4").collect():
        text = texts[r["doc_id"]]
        places = [x["start"] for x in r["terms"] if text[x["start"] : x["end"]].lower() == "falconer"]
        assert places == [m.start() for m in re.finditer("(?i)falconer", text)]
    assert not any("falconer" in r["text"].lower() for r in privacy.sanitise(table).collect())


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", ""), ("<p>" + PROSE, PROSE),
    ("<nav><a href=x>Home</a></nav><article><h1>Tit&eacute;l</h1><p>a\n b&nbsp;c<p><b>bold <i>x</i></b><br>y</article><footer>f</footer>", "Titél\na b c\nbold x y"),
    (f"<div class='sidebar'>{PROSE}</div><p>Short.</p><p>{PROSE}</p><script>var a='</p>';</script>", f"Short.\n{PROSE}"),
    (f"<main><p>{PROSE}</p><section id=comments><p>{PROSE}</p></section><form>{PROSE}</form></main>", PROSE),
    ("</div></p><article><div><p>open" + "<div>" * 3000, "open"),
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{PROSE}</p></body></html>", PROSE),
    (f"<head><title>T</title><script>x()</script><div>{PROSE}</div>", PROSE),
    (f"<head><title>T</title>\n{PROSE}", PROSE),
    *[(f"<{tag}><article><p>{PROSE}</article></{tag.split()[0]}><footer>{PROSE}</footer>", PROSE)
      for tag in ("div class='layout with-sidebar'", "div class=no-sidebar", "div class='page sidebar'", "form action=x")],
    *[(f"<article class='{name}'><p>{PROSE}<div class='comments'><p>{PROSE}</div></article>", PROSE)
      for name in ("post has-related", "post comments-open", "post related")],
    (f"<form><div class=main-nav><a href=x>Home</a></div><p>{PROSE}<p>{PROSE}</form>", f"{PROSE}\n{PROSE}"),
    (f"<ul class=menu><li><a href=x>Главная</a></ul><p>{RUSSIAN}<p>Да.<footer>{RUSSIAN}</footer>", f"{RUSSIAN}\nДа."),
    (f"<ul><li><a href=x>{CHINESE}</a></ul><p>{CHINESE}<div class=ad>{CHINESE}</div>", CHINESE),
    ("<div class=ad>" * 20_000 + PROSE, PROSE),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_page_rows_keep_their_ids(spark):
    pages = spark.createDataFrame([(None, None, None), (2**60, "u", f"<p>{PROSE}"), (2**60, "u", f"<p>{PROSE}")], "page_id long, url string, html string")
    assert Counter(map(tuple, html_text.extract_text(pages).collect())) == {(None, None, "", 0): 1, (2**60, "u", PROSE, len(PROSE)): 2}


def test_long_notices_are_found_wherever_they_lie(spark):
    notice = " ".join(f"term{k}" for k in range(150))
    texts = [f"{'x ' * k}{notice}{' y' * 200}" for k in (0, 50, 131, 255)] + [f"released {'x ' * 100} under the mit license"]
    found = licenses.notice_matches(docs(spark, texts), [("long", notice), ("mit", "Released under the MIT License")])
    assert {(r["doc_id"], r["label"]) for r in found.where("containment = 1").collect()} == {(k, "long") for k in range(4)}


def test_words_of_a_notice_in_another_wording_are_none(spark):
    # Invented sentences that hold all words of a notice.
    texts = [
        "The team at MIT released a new dataset today, which is available under the terms of a proprietary license",
        "This work is not licensed under the GPL; a creative person at the commons wants 4.0 percent attribution in an international license",
        "Released under the MIT License",
        "Code (c) someone. This work is licensed under a Creative Commons Attribution 4.0 International Licence",
    ]
    labels = {r["doc_id"]: r["labels"] for r in licenses.license_report(docs(spark, texts)).collect()}
    assert labels == {0: "", 1: "", 2: "mit", 3: "cc-by"}
