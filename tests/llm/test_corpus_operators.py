"""Text corpus operators on small made-up rows: nulls, empty, repeated and very long texts, clashing columns."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts, read_ranks
from storepulse.llm.components import connected_components
from storepulse.llm.decision_list import fit_decision_list, judge_quality, keep_good_texts
from storepulse.llm.decontamination import find_leaks, longest_safe_step, without_leaks
from storepulse.llm.license_scan import scan_licenses
from storepulse.llm.line_templates import without_recurring_lines
from storepulse.llm.main_text import extract_main_text
from storepulse.llm.near_duplicates import keep_one_of_each, near_duplicates
from storepulse.llm.pu_quality import learn_quality, quality_stats, score_quality, train_quality
from storepulse.llm.queries import vocabulary_path
from storepulse.llm.text_stats import WORD, text_stats
from storepulse.llm.toxicity import score_toxicity, train_toxicity
from storepulse.llm.warc import read_archives, reachable, write_archives

DOCS = "doc_id long, text string, stats string, ids int"
LONG = " ".join(f"w{i % 5000}" for i in range(60_000))


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in "abcdefgh" for b in ("lo", "ri", "ne", "tu", "ka")], k=n))


def docs(spark, texts, start=0):
    """Rows with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in enumerate(texts, start)], DOCS)


def test_repeated_windows_equal_brute_force():
    for seed in range(200):
        text = words(seed, seed)
        w = WORD.findall(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 5)}
        assert text_stats(text)[4] == len(covered)


def test_decision_list_learns_a_conjunction_and_filters_rows(spark):
    random_rows = np.random.default_rng(0).random((3000, 3))
    bad = (random_rows[:, 0] > 0.7) & (random_rows[:, 2] < 0.4)
    rules = fit_decision_list(random_rows, bad, ["symbols_per_word", "repeat_share", "echo_share"])
    assert rules and all(rule.precision >= 0.9 for rule in rules)
    assert fit_decision_list(random_rows, np.zeros(3000, bool), ["a", "b", "c"]) == []
    rows = docs(spark, [words(1, 50), None, "", "too short", "same again " * 50, words(1, 50)])
    found = {r["doc_id"]: r["kept"] for r in judge_quality(rows, []).collect()}
    assert found == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
    assert [tuple(r) for r in keep_good_texts(rows, []).collect()] == [tuple(r) for r in rows.filter("doc_id in (0, 5)").collect()]
    assert keep_good_texts(rows.limit(0), []).count() == 0


def test_toxicity_on_held_out_texts(spark):
    texts = [words(i, 60) + (" vile" if i % 4 == 0 else "") + words(-i, 20) for i in range(800)]  # "vile" stands in for an insult
    toxic = np.array([int(i % 4 == 0) for i in range(800)])
    texts = [t.replace(" vile", " vile ") for t in texts]
    model = train_toxicity(texts[:600], toxic[:600])
    rows = docs(spark, [*texts[600:], None, "", LONG + " vile"])
    found = [r["predicted"] for r in score_toxicity(spark, rows, model).orderBy("doc_id").collect()]
    assert np.mean(np.array(found[:200]) == toxic[600:]) > 0.97 and found[200:] == [0, 0, 1]
    assert 0 <= train_toxicity(["a b"], np.array([0])).score(None) <= 1


def test_quality_from_positive_and_unlabelled_rows(spark):
    good = [words(i, 80).capitalize() + "." for i in range(600)]
    junk = [" ".join(f"{w}###" for w in words(i, 80).split()) for i in range(1000, 1100)]
    stats = lambda texts: np.array([text_stats(t)[5:] for t in texts], float)
    model = train_quality(stats(good[:300]), stats(good[300:] + junk), 0.75)
    rows = docs(spark, [good[0], junk[0], None, ""])
    found = {r["doc_id"]: r for r in score_quality(quality_stats(rows), model).collect()}
    assert found[0]["predicted"] == 1 and found[1]["predicted"] == 0 and all(0 <= r["score"] <= 1 for r in found.values())


@pytest.mark.parametrize("bad_share", [0.1, 0.5])
def test_quality_learns_from_good_labels_alone(spark, bad_share):
    texts = [words(i, 80).capitalize() + "." for i in range(1000)]
    bad = [i % 100 < 100 * bad_share for i in range(1000)]
    texts = [" ".join(f"{w}###" for w in t.split()) if b else t for t, b in zip(texts, bad, strict=True)]
    stats = quality_stats(docs(spark, [*texts, None, ""]))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1000, 3) if not bad[i]], "doc_id long, quality int")
    found = [r["predicted"] for r in score_quality(stats, learn_quality(stats, labels)).orderBy("doc_id").collect()]
    assert np.mean([p != b for p, b in zip(found[:1000], bad, strict=True)]) > 0.97
    unknown = score_quality(stats, learn_quality(stats, labels.limit(0))).select("score").distinct().collect()
    assert [r["score"] for r in unknown] == [0.5]
    assert score_quality(stats.limit(0), learn_quality(stats.limit(0), labels)).count() == 0


@pytest.fixture(scope="module")
def bpe():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = read_ranks(vocabulary_path())
    return ByteBpe(ranks), tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_decodes(spark, bpe):
    own, other = bpe

    @settings(max_examples=500, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"])))
    def same(text):
        assert own.encode(text).tolist() == other.encode_ordinary(text)

    same()
    texts = [None, "", "a  b\n\n c\x1c'll  ", "é漢字🎉", "x" * 3000, LONG]
    rows = decode_ids(spark, encode_texts(spark, docs(spark, texts).drop("ids"), own), own).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]
    assert [r["ids"] for r in rows] == [other.encode_ordinary(t or "") for t in texts]


def test_encoder_with_little_memory(spark, bpe):
    own, other = bpe
    small = ByteBpe(read_ranks(vocabulary_path()), remembered=40)
    texts = [words(i, 300) + f" once{i}" for i in range(20)]
    assert [small.encode(t).tolist() for t in texts] == [other.encode_ordinary(t) for t in texts]
    for memory in (small._chunks, small._neighbours):
        assert len(memory) + len(memory._older) <= 40
    rows = decode_ids(spark, encode_texts(spark, docs(spark, texts).drop("ids"), small), small)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # one Python worker does both steps
    assert [bytes(r["decoded"]).decode() for r in rows.orderBy("doc_id").collect()] == texts


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == (0 if i < 100 else 100) for i in found) and len(found) == 41 + 50


def test_near_duplicates_equal_brute_force(spark):
    base, texts = words(5, 120).split(), []
    for i in range(120):  # a large group around one text, of which no copy needs to resemble every other
        copy = list(base)
        for k in random.Random(i).sample(range(120), i % 5):
            copy[k] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    texts += [words(i, 40) for i in range(50)] + [words(3, 40).upper(), None, "", " \n", "one", "one", "ONE two", LONG, LONG]
    rows = docs(spark, texts)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_duplicates(rows).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == group and [r["n_shingles"] for r in found] == [len(s) for s in sets]
    kept = keep_one_of_each(rows)
    assert kept.columns == rows.columns and kept.count() == len(set(group))
    assert near_duplicates(rows.limit(0)).count() == 0


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [words(i, 15 + i) for i in range(900, 930)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [words(i, 30 * i) + ("\n" if i % 2 else " , ") + items[i].upper() + ". " + words(-i, i) for i in range(30)]
    rows = docs(spark, [*texts, None, "", "too short", words(77, 500), LONG])
    found = find_leaks(rows, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(30)} and all(r["similarity"] == 1 for r in found)
    assert {r["doc_id"] for r in without_leaks(rows, benchmark).collect()} == set(range(30, 35))
    assert find_leaks(rows, benchmark.limit(0)).count() == 0
    for n in range(1, 60):  # every way to miss as many shingles as the similarity allows leaves such a run
        missing = n * 20 // 180
        assert longest_safe_step(n, 80) == max(1, -(-(n - missing) // (missing + 1)))


def test_recurring_lines_go_and_copies_stay(spark):
    passage = words(1, 60).split()
    varied = [" ".join(passage[:i] + ["other"] + passage[i + 1 :]) for i in range(10)]  # one word changes each time
    own = [f"{words(i, 70)}\n{words(-i, 70)}" for i in range(100, 110)]
    texts = [f"{o}\nVisit number {i * 37} of our page today\n{v}" for i, (o, v) in enumerate(zip(own, varied, strict=True))]
    copies = [words(500, 50) + "\n" + words(501, 50)] * 6
    rows = docs(spark, [*texts, *copies, None, "", LONG])
    found = without_recurring_lines(rows, count_col="dropped").orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [*own, *copies, None, "", LONG]
    assert [r["dropped"] for r in found] == [2] * 10 + [0] * 9
    assert without_recurring_lines(rows.limit(0)).count() == 0


def test_copied_documents_count_once(spark):
    notice, article = words(1, 60), f"{words(2, 60)}\n{words(3, 60)}\n{words(4, 60)}"
    copies = [f"{article}\n{notice}"] * 30 + [f"{article}\n{notice}\n{words(i, 8)}" for i in range(50, 60)]
    own = [words(i, 50) for i in range(100, 104)]  # fewer words than the notice has
    rows = docs(spark, [*copies, *(f"{o}\n{notice}" for o in own), f"{words(5, 300)}\n{words(2, 60)}"])
    found = [r["text"] for r in without_recurring_lines(rows).orderBy("doc_id").collect()]
    assert found == [*(c.replace(f"\n{notice}", "") for c in copies), *own, f"{words(5, 300)}\n{words(2, 60)}"]


def test_families_of_lines_that_begin_alike(spark):
    start = words(1, 3)
    large, small = (f"{start} {words(i, 14)}" for i in (2, 3))
    own = [words(i, 90) for i in range(100, 116)]
    varied = [f"{large if i < 10 else small} {words(i + 200, 3)}" for i in range(16)]
    found = without_recurring_lines(docs(spark, [f"{o}\n{v}" for o, v in zip(own, varied, strict=True)])).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == own


def test_short_lines_beyond_chance(spark):
    own = [f"{words(i, 90)}\n{words(i + 500, 1)}." for i in range(100, 220)]  # the last line is any of 40 frequent words
    marked = [f"{o}\nAll rights reserved." if i < 6 else o for i, o in enumerate(own)]
    found = without_recurring_lines(docs(spark, marked)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == own


def test_short_lines_may_vary_in_a_name(spark):
    own = [words(i, 90) for i in range(100, 108)]
    names = ["Ann Lee", "Bo Diaz", "Cy Roth", "Di Moss", "Ed", "Flo", "Gus", "Hal"]
    found = without_recurring_lines(docs(spark, [f"{o}\nRead more articles written by {n}" for o, n in zip(own, names, strict=True)])).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == own


def test_main_text_without_furniture(spark):
    page = """<html><head><title>No</title><script>x("</p>")</script></head><body><header>Site</header><nav><a href=1>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n words.<p>Second.<aside>See also</aside></article>
      <form>Name <input></form><section id="comments"><p>Nice article, thanks a lot for writing it.</p></section><footer>&copy; me</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article><p>Never closed &lt;b")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert found == {1: ("A & B First bold words. Second.", 31), 2: ("", 0), 3: ("", 0), 4: ("Never closed <b", 15)}


def test_main_text_inside_named_layouts(spark):
    article = "<article><p>The text of the article.</p></article>"
    comments = '<div id="comments"><article><p>A comment on it.</p></article></div>'
    layouts = ['class="layout has-sidebar"', 'class="no-sidebar"', 'id="search"', 'class="legal-texts"']
    htmls = [f'<div {names}>{article}</div><div class="site-footer">Us</div>{comments}' for names in layouts]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    assert [r["text"] for r in extract_main_text(pages).collect()] == ["The text of the article."] * 4


def test_main_text_without_named_parts_and_link_lists(spark):
    names = ["ad-container", "ad-slot", "cookie-message", "comment-body", "user-comments"]
    parts = [f'<div class="{name}"><p>Not part of what the article has to say.</p></div>' for name in names]
    parts += ["<ul>" + "".join(f"<li><a href='/{i}'>Another page to read</a></li>" for i in range(4)) + "</ul>"]
    page = "<article><p>First <a href='/x'>linked</a> words.</p>{}<p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    pages = spark.createDataFrame([(i, "u", page.format(part)) for i, part in enumerate(parts)], "page_id long, url string, html string")
    assert [r["text"] for r in extract_main_text(pages).orderBy("page_id").collect()] == ["First linked words. Here x=2 holds."] * 6


def test_benchmark_items_without_spaces(spark):
    item = "今天的天气非常好我们去公园散步"  # made up for the test
    benchmark = spark.createDataFrame([(1, item), (2, "天气")], "item_id long, text string")
    rows = docs(spark, [f"前面还有别的话。{item}。后面也有。", "今天我们在家里看书没有去公园", item[:14] + "走", words(1, 50)])
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(rows, benchmark).collect()} == {(0, 1), (2, 1)}


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files\n" \
        "(the Software), to deal in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, " \
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to:"
    texts = ["See the Apache-License and CC BY 4.0, Apache  license", notice, None, "", "permit licenses", LONG]
    found = scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert tuple(found[0])[1:8] == (11, 3, 2, 9, "apache,cc-by", "apache,cc-by", 1.0)
    assert found[1]["labels"] == "mit" and found[1]["n_base"] == 0 and 0.8 <= found[1]["score"] <= 1
    assert all(r["labels"] == "" and r["score"] == 0 and r["first_word"] is None for r in found[2:])


def test_archives_with_magic_inside_payloads(spark, tmp_path):
    fake = "a WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n tail"
    htmls = [fake, "", None, "x", "WARC/1.1\r\n", "x", "ü" * 50, fake, "\r\n\r\n"] * 5
    pages = spark.createDataFrame([(i, "http://a b\n", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    write_archives(pages.repartition(2), str(tmp_path / "archive"))
    found = {r["record_id"]: r for r in read_archives(spark, str(tmp_path / "archive")).collect()}
    first = {}
    for i, h in enumerate(htmls):
        h = h or ""
        r, leader = found[f"urn:page:{i}"], first.setdefault(h, i)
        digest = base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(h.encode()), digest)
        assert r["refers_to"] == (None if leader == i else f"urn:page:{leader}")
    assert reachable(np.array([2, 3, 4, 4, 5])).tolist() == [True, False, True, False, True]
    assert spark.range(1).select(F.lit(len(found))).first()[0] == len(htmls)
