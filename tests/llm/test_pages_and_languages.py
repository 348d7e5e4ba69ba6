"""Web archives and language identification."""

import hashlib
import html
import os
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from tablewash.llm import html_text, jobs, language_id, warc
from tablewash.llm.binary_files import read_files
from tests.conftest import data_root
from tests.llm.data import documents

LONG = "<p>" + "x" * 200 + "</p>"
PAGES = [(5, "http://a/ü?q=1\r\nX: y", LONG), (3, None, LONG), (3, None, LONG), (9, "http://b", "short"),
         (10, "http://b", "short"), (11, "", None), (12, "u", ""), (13, "u", "é" * 400_000), (None, "u", LONG)]


def test_archives_give_back_every_payload(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, 1, "z") for p in PAGES],
                                  "page_id long, url string, html string, digest int, refers_to string")
    path = scratch_dir + "/warc"
    warc.write_archives(warc.mark_revisits(pages), path)
    got = sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in warc.read_archives(spark, path).collect()), key=repr)
    want = []
    for i, _, html in PAGES:
        raw = (html or "").encode()
        revisit = html == LONG and i != 3
        want.append((str(i), len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response",
                     "3" if revisit else None))
    assert got == sorted(want, key=repr)

    bundles = [bytes(r.content) for r in read_files(spark, path).collect()]
    found = [warc.read_record(b, "13") for b in bundles]
    assert [f[1].decode() for f in found if f] == ["é" * 400_000]
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(b, read_across_frames=True).read() for b in bundles)
    assert len(list(warc.parse_records(plain))) == len(PAGES)


def test_archives_of_an_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(pages), scratch_dir + "/none")
    assert warc.read_archives(spark, scratch_dir + "/none").count() == 0


@pytest.mark.parametrize("count", [2, 4, 9, 40])
def test_codewords_differ_in_several_bits(count):
    codes = language_id.codewords(count)
    distances = [(codes[i] != codes[j]).sum() for i in range(count) for j in range(i)]
    assert min(distances) >= (1 if count == 2 else 4)


def test_held_out_documents_get_their_language(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(data_dir + "/documents.parquet").select("doc_id", "lang", "text")
    found = jobs.identify_document_languages(spark, data_dir).join(docs, "doc_id").where("held_out")
    total, right = found.select(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert right >= 0.97 * total


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"),
                                  (3, None, "de"), (4, "nobody knows", None)], "doc_id int, text string, lang string")
    model = language_id.fit_languages(rows)
    found = documents(spark).select("doc_id", language_id.predicted_language(model, F.col("text")).alias("p"))
    by_id = {r.doc_id: r.p for r in found.collect()}
    assert by_id[2].lang == by_id[3].lang == "und" and by_id[2].score == 0
    assert by_id[5].lang == "de" and by_id[1].lang == "en"
    nothing = language_id.fit_languages(rows.where("false"))
    assert nothing.predict("the cat") == ("und", 0.0)
    one = language_id.fit_languages(rows.where("lang = 'de'"))
    assert one.predict("the cat") == ("de", 1.0)


# A made-up page with side matter of many kinds around and inside the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header class=top><h1>Site</h1><p>slogan</p></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies, a lot of them, please accept all of these now</div>
<div class=wrap><div class="content"><h2>Short</h2><p>First <b>bold</b> line &eacute;,<br>
with a &lt;tag&gt; and many words to be read by all.<script>var a = "</p>";</script>
<ul><li>One item<li>Two</ul><table><tr><td>cell a</td><td>cell b</td></tr></table>
<div class="share-buttons">Share me now</div><!-- <p>hidden</p> --><p>Last</p><form>Subscribe <input> now</form></div>
<div class="sidebar">one two three four five six seven eight nine ten</div>
<div class="comments"><p>I think this is a great article, thanks for it, really</p></div></div><footer>bye</footer>"""


def test_main_text_leaves_out_side_matter():
    assert html_text.main_text(PAGE, html_text.Weights()) == "\n\n".join(
        ["Short", "First bold line é, with a <tag> and many words to be read by all.", "One item", "Two",
         "cell a", "cell b", "Last"])


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<nav>only a menu</nav>", ""), ("plain < text &amp; more", "plain < text & more"),
    ("<p>a b<p>c d e f", "a b\n\nc d e f"), ("<a " + "\"'" * 5000, "<a " + "\"'" * 5000),
    ("<div>" * 3000 + "deep words", "deep words"), ("<p>" + "many words " * 100_000, "many words " * 99_999 + "many words")])
def test_main_text_of_odd_pages(page, text):
    assert html_text.main_text(page, html_text.Weights()) == text


def test_best_stretch_equals_trying_all():
    import itertools
    import random
    rnd = random.Random(1)
    for _ in range(200):
        scores = [rnd.randrange(-5, 5) for _ in range(rnd.randrange(0, 9))]
        start, end = html_text.best_stretch(scores)
        every = [sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        assert sum(scores[start:end]) == max([0, *every])


def test_articles_of_labelled_pages_come_back_whole(spark):
    data_dir = os.path.join(data_root(), "odd")
    pages = {r.page_id: r.html for r in spark.read.parquet(data_dir + "/pages.parquet").collect()}
    for r in jobs.extract_page_texts(spark, data_dir).collect():
        article = re.search("<article>(.*?)</article>", pages[r.page_id] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", " " * (b == "<br>"), b)).split()) for b in blocks]
        assert r.text == "\n\n".join(t for t in texts if t)
        assert r.n_chars == len(r.text)


def test_weights_without_labelled_pages(spark):
    none = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id int, html string")
    assert html_text.fit_weights(none) == html_text.Weights()


ARTICLE = "<p>One long paragraph tells what the page is about, word for word.</p><p>Another<br>one ends it.</p>"
ARTICLE_TEXT = "One long paragraph tells what the page is about, word for word.\n\nAnother one ends it."


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div id='search-result-page'", "form id='aspnetForm'",
                                     "div class='widget'", "section class='with-comments'", "div"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_named_like_side_matter_hold_the_article(wrapper, inner):
    page = (f"<html><body><nav><a>Home</a> <a>News</a></nav><{wrapper}><{inner}>{ARTICLE}</{inner}>"
            f"<div class='sidebar'>Read more news here</div></{wrapper.split()[0]}><footer>All rights reserved</footer></body></html>")
    assert html_text.main_text(page, html_text.Weights()) == ARTICLE_TEXT


def test_reader_comments_stay_out():
    comment = "<article class='comment-body'><p>" + "I have a lot to say about this. " * 20 + "</p></article>"
    page = f"<html><body><article>{ARTICLE}</article><div id='comments'>{comment * 5}</div></body></html>"
    assert html_text.main_text(page, html_text.Weights()) == ARTICLE_TEXT


def test_text_after_the_page_and_deep_menus_stay_out():
    page = f"<html><body><div><article>{ARTICLE}</article></div></body></html><p>Served in 12 ms</p>"
    assert html_text.main_text(page, html_text.Weights()) == ARTICLE_TEXT
    deep = f"<html><body><article>{ARTICLE}{'<div>' * 600}<nav>Home News Contact</nav></article></body></html>"
    assert html_text.main_text(deep, html_text.Weights()) == ARTICLE_TEXT
