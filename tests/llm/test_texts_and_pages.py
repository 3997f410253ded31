"""Decontamination, licenses, page text, URL rules, archives and scores on rows made up for the tests."""

import base64
import hashlib
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tripyard.llm import decontamination, html_text, licenses, toxicity, urls, warc
from tripyard.workspace import new_work_dir


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [200_000, 7])
def test_benchmark_words_equal_those_of_a_plain_scan(spark, odd_docs, odd_texts, block):
    items = [(1, "a b c d e f g h i j k"), (1, "two"), (2, "word1 filler1 word2 filler2"), (None, "one"), (3, None), (4, "")]
    items += [(5, " ".join(odd_texts[9].split()[100:130]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = {}
    for h in decontamination.benchmark_hits(odd_docs, benchmark, block=block).collect():
        hits.setdefault(h["doc_id"], set()).update(range(h["start"] - 1, h["start"] - 1 + h["n_words"]))
    windows = {tuple(w[k : k + 10]) for _, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))}
    for k, text in enumerate(odd_texts):
        own, want = words(text), set()
        for n in {len(w) for w in windows}:
            want |= {p for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows for p in range(i, i + n)}
        assert hits.get(k, set()) == want
    if block > 7:
        got = {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in decontamination.contamination(odd_docs, benchmark).collect()}
        assert got == {k: (len(words(t)), len(hits.get(k, ()))) for k, t in enumerate(odd_texts)}
        assert decontamination.contamination(odd_docs, benchmark.where("false")).where("contaminated").count() == 0


def test_license_phrases_and_notices(spark, odd_docs, odd_texts):
    texts = ["CC-BY cc by, MIT License", "x\nPermission is granted free of charge to any person obtaining a copy of this software and the associated documentation files"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second = sorted(licenses.license_scan(docs).collect())
    assert tuple(first) == (0, 6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 1.0)
    assert second["n_base"] == 0 and second["labels"] == "mit" and 0.8 <= second["score"] < 1
    assert licenses.license_scan(odd_docs).where("n_base = 0 and labels = ''").count() == len(odd_texts)


@pytest.mark.parametrize("width, mark", [(72, ""), (40, "# "), (30, " * ")])
def test_wrapped_license_notices(spark, width, mark):
    notices = sorted(licenses.NOTICES.items())
    texts = ["\n".join(["Copyright of somebody", "", *textwrap.wrap(f"{notice}, and so on for some more lines.", width)]) for _, notice in notices]
    texts = [mark + text.replace("\n", "\n" + mark) for text in texts] + ["The work\nis done under\nthe sun\n\nand to the public"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["labels"], r["score"]) for r in licenses.license_scan(docs, phrases={"no such phrase": "none"}).collect())
    assert found == [*((k, label, 1.0) for k, (label, _) in enumerate(notices)), (len(notices), "", 0.0)]


def test_notices_in_a_text_of_very_many_lines(spark):
    lines = ["one of the\nmany"] * 100_000
    notice = textwrap.fill(licenses.NOTICES["mit"], 40)
    docs = spark.createDataFrame([(1, "\n".join([*lines, notice, *lines])), (2, "\n".join(lines))], "doc_id long, text string")
    assert [(r["labels"], r["score"]) for r in licenses.license_scan(docs).orderBy("doc_id").collect()] == [("mit", 1.0), ("", 0.0)]


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use them</div>"
        "<p>This is the first of the long paragraphs that a reader of the page came for.<p>Short&nbsp;one &amp; <b>bo</b>ld."
        "<p>And it is followed by another of the long ones, with as many words as it takes.<script>var a='</p>'</script>"
        "<div id=comments><p>I do not agree with any of this and it is not what the text was about.</div><footer>c</footer>"
    )
    text = html_text.main_text(page)
    assert text.startswith("This is the first") and "Short one & bold. And it" in text and text.endswith("it takes.")
    assert [html_text.main_text(x) for x in (None, "", "plain", "<p", "<!-- open")] == ["", "", "plain", "<p", ""]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar">{}</body>',
        "<body class=no-sidebar><form id=all>{}</form></body>",
        "<form><body>{}</body></form>",
        '<body><article class="post ad-free">{}</article><div id=comments><article class=comment>I do not agree with any of this at all</article></div>',
        '<div class="page no-comments"><main id="main-search">{}</main></div><form class=search><p>Find it here</form>',
        "<form><div class=sidebar><article>{}</article></div></form><aside><article>Another one</article></aside>",
    ],
)
def test_names_and_forms_do_not_drop_articles(page):
    text = "This is the first of the long paragraphs that a reader of the page came for."
    assert html_text.main_text(page.format(f"<p>{text}</p>")) == text


def test_longest_rule_wins(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("b.a.org/", "allow"), ("a.org/x/y", "allow"), ("com/", "block")]
    tests = ["http://A.org/x/1", "http://a.org/x/y?q", "s://c.b.a.org/", "http://org", "http://notorg/", None, "x", "http://casino.net/", "http://z.com/#a"]
    pages = spark.createDataFrame(list(enumerate(tests)), "page_id long, url string")
    want = ["a.org/x/", "a.org/x/y", "b.a.org/", None, None, None, None, None, "com/"]
    for block in (2, 100):
        got = sorted(urls.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), block=block).collect())
        assert [r["rule"] for r in got] == want
        assert [r["verdict"] for r in got] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "block", "block"]


def test_archives_come_back_whole(spark, odd_texts):
    html = [*odd_texts, "\r\n\r\n", "\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\nquoted\r\n\r\n"]
    pages = spark.createDataFrame([(k, f"http://x/{k}\r\n", t) for k, t in enumerate(html)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "warc-test")
    records = warc.read_archive(spark, folder, warc.write_archive(pages, folder))
    assert records.count() == 3 * len(html) and records.where("not complete").count() == 0
    got = {r["capture_id"]: r["response"] for r in warc.captures(records).where("request.complete and metadata.complete").collect()}
    for k, text in enumerate(html):
        last = max(i for i, t in enumerate(html) if (t or "") == (text or ""))
        one = got[f"<urn:page:{k}:response>"]
        if k == last:
            digest = base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
            assert (one["payload"], one["payload_digest"]) == (text or "", digest)
        else:
            assert (one["record_type"], one["refers_to"]) == ("revisit", f"<urn:page:{last}:response>")


def test_scores_tell_held_out_texts_apart(spark, odd_docs, odd_texts):
    rows = [(k, f"the day{k} {'good' if k % 8 else 'rotten'} thing{k} {'calm' if k % 8 else 'fool'} for number {k * 7}", int(k % 8 == 0)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 150"))
    assert toxicity.restore("f00l", model) == "fool" and toxicity.restore("r o t t e n", model) == "rotten"
    scored = docs.withColumn("score", toxicity.toxicity(docs, F.col("text"), model)).where("doc_id >= 150")
    assert scored.where("(score >= 0.3) != (toxic = 1)").count() == 0
    hidden = spark.createDataFrame([("you f00l",), ("a r o t t e n day",), (None,), ("",)], "text string")
    assert [r[0] >= 0.3 for r in hidden.select(toxicity.toxicity(docs, F.col("text"), model)).collect()] == [True, True, False, False]


def test_every_label_counts(spark):
    # Texts and labels made up for the test: 50 words, each in 12 toxic texts and in no other.
    words = [f"q{a}{b}" for a in "bcdfg" for b in "hjklmnprst"]
    rows = [(k * 5 - 9000, f"day{k} {words[k // 50 % 50] if k % 50 == 0 else 'calm'}", int(k % 50 == 0)) for k in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs, doubt=3.5)
    told = spark.createDataFrame([(f"the {w} here",) for w in words], "text string").select(toxicity.toxicity(docs, F.col("text"), model))
    assert [r[0] for r in told.collect()] == pytest.approx([12 / (12 + 3.5**2)] * 50)


def test_disguised_words_are_found_wherever_their_signs_stand(spark):
    # Texts and labels made up for the test.
    bad = ("ass", "idiot", "fool")
    rows = [(k, f"the day{k} {bad[k // 4 % 3] if k % 4 == 0 else 'calm'} thing{k} is here", int(k % 4 == 0)) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs)
    hidden = ["you a$$", "an a55 here", "what an idi07", "such a$$!", "you f00l!!", "a s s", "one a.s.s too", "f o o l"]
    plain = ["calm!", "4 5 5", "the day7 is calm", "is it 5?"]
    texts = spark.createDataFrame(list(enumerate(hidden + plain)), "doc_id long, text string")
    scores = {r["text"]: r["score"] for r in texts.select("text", toxicity.toxicity(docs, F.col("text"), model).alias("score")).collect()}
    assert [t for t in hidden if scores[t] < 0.3] == [] and [t for t in plain if scores[t] >= 0.3] == []
