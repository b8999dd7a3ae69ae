"""Page operators: archive round trips and text extraction from made-up pages."""

import hashlib
import itertools
import random

import numpy as np

from cardioscope.llm import html_extraction, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>{title}</h1><p>{first}<p>{second}</article><footer>&copy; Site</footer></body></html>"""


def page(number: int) -> str:
    words = random.Random(number).choices("river stone light over under again morning paper house".split(), k=60)
    return PAGE.format(title=f"Story {number}", first=" ".join(words[:40]) + ".", second=" ".join(words[40:]) + " &amp; more.")


def test_archives_read_back(spark):
    twice = page(1)
    rows = [(5, "http://www.b.example/x?q=1", twice), (3, "https://a.example/\r\nX: y", twice), (9, None, twice), (4, "http://a.example/", None),
            (6, "http://a.example/", ""), (7, "ftp:odd", "short"), (8, "http://[bad", "short"), (2, "http://b.example", "a\r\n\r\nWARC/1.1\r\nü" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = warc.archive_pages(pages, records_per_archive=2).collect()
    assert len(got) == len(rows)
    for row in got:
        payload = (next(h for i, _, h in rows if i == row.page_id) or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if row.page_id in (5, 9) else ("response", None))
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_runs():
    draw = random.Random(4)
    for count in range(9):
        runs = [sorted((draw.randrange(20),) for _ in range(draw.randrange(7))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert warc.url_key("HTTP://user@WWW.News.example:80/A?b#c") == "example,news)/a?b"
    assert warc.url_key("") == "" and warc.url_key("http://x.example") == "example,x)/"


def test_held_out_pages_are_extracted(spark):
    pages = spark.createDataFrame([(i, page(i), "clash") for i in range(60)] + [(100, None, "x"), (101, "", "x"), (102, "<p", "x")],
                                  "page_id long, html string, text string")
    labeller = html_extraction.learn_labeller(pages.where("page_id < 40"))
    got = {r.page_id: r for r in html_extraction.extract_text(pages, labeller).collect()}
    for i in range(60):
        title, first, second = got[i].text.split("\n")
        assert title == f"Story {i}" and first.count(" ") == 39 and second.endswith("& more.") and got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (100, 101, 102)] == ["", "", ""]


def test_regions_inside_the_article_are_left_out(spark):
    pages = spark.createDataFrame([(page(i),) for i in range(40)], "html string")
    labeller = html_extraction.learn_labeller(pages)
    text = html_extraction.main_text("""<header><a href=x>Home</a></header><div class="cookie-notice">We use cookies on this site.</div>
        <main><header><h1>A title</h1></header><p>First words with <a href="x > y">a link</a> and<br>a break in the line.
        <aside>See also this other page.</aside><form><label>Mail</label></form><div id=comments><p>What a nice post this is, thanks.</p></div>
        </main><div class="sidebar">Top ten</div>""", labeller)
    assert text == "A title\nFirst words with a link and a break in the line."


def test_articles_inside_wrappers(spark):
    """Layout classes and page-wide forms around an article hide nothing; comments stay out even as articles."""
    labeller = html_extraction.learn_labeller(spark.createDataFrame([(page(i),) for i in range(40)], "html string"))
    story = "<h1>A title</h1><p>The first words of a story that goes on for a while, as stories do on most days of the year."
    expected = "A title\nThe first words of a story that goes on for a while, as stories do on most days of the year."
    comment = "<article><p>What a nice story this is, I read it twice and will read it again tomorrow morning.</p></article>"
    for around in ('<div class="content-sidebar-wrap"><main>{}</main></div>', '<form id="aspnetForm"><nav>Menu</nav><article>{}</article></form>',
                   '<div class="has-cookie-banner"><div><article>{}</article></div></div>', '<main class="related-layout">{}</main>'):
        page_html = around.format(story) + f'<div class="comments">{comment}</div><section id="related">{comment}</section>'
        assert html_extraction.main_text(page_html, labeller) == expected


def test_formulas_stay_in_their_line(spark):
    labeller = html_extraction.learn_labeller(spark.createDataFrame([(page(i),) for i in range(40)], "html string"))
    text = html_extraction.main_text("<article><p>Let <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math> hold from now on.</article>", labeller)
    assert text == "Let x=2 hold from now on."


def test_pages_without_labels(spark):
    """No page names its regions: long sentences are found all the same, menus are not."""
    body = "".join(f"<div>Sentence {i} of a page that has no classes at all, only divisions with text of some length in them.</div>" for i in range(4))
    pages = spark.createDataFrame([(f"<div><a href=/>Home</a></div>{body}<div>&copy; Site</div>",), ("<p>Some text.</p>",)], "html string")
    labeller = html_extraction.learn_labeller(pages)
    texts = sorted((row.text for row in html_extraction.extract_text(pages, labeller).collect()), key=len)
    assert texts[1].count("\n") == 3 and "Home" not in texts[1] and "Site" not in texts[1]


def test_decoding_finds_the_best_of_all_label_sequences():
    draw = np.random.default_rng(8)
    for length in range(1, 9):
        labeller = html_extraction.BlockLabeller()
        labeller.emission, labeller.transition = draw.normal(size=labeller.emission.shape), draw.normal(size=(2, 2))
        features = draw.integers(0, 2, (length, len(html_extraction.FEATURES)))
        scores = features @ labeller.emission

        def total(labels):
            return sum(scores[i, k] for i, k in enumerate(labels)) + sum(labeller.transition[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(labeller.decode(features)) == max(itertools.product((0, 1), repeat=length), key=total)


def test_no_labelled_pages(spark):
    pages = spark.createDataFrame([("<p>Some text.</p>",)], "html string")
    labeller = html_extraction.learn_labeller(pages.limit(0))
    assert html_extraction.extract_text(pages, labeller).count() == 1
