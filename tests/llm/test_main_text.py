import time

from clinicflow.llm.main_text import extract_main_text, main_text

# Pages made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{x:y}</style><script>var a="<p>no</p>";</script></head>
<body><header><a href="/">Home</a></header><nav><ul><li>One</li><li>Two</li></ul></nav>
<div class="cookie-notice">We use cookies on this site, and we tell you so at some length.</div>
<article><header><h1>A &amp; B</h1></header><p>First   paragraph,<br>with a <b>break</b> &eacute;.<p>Short.</p>
<div class="ad">Buy a very fine thing today, while there still are fine things.</div>
<p>After the advert.</p><!-- <p>hidden</p> --><form>Your mail <input name=x></form></article>
<section id="comments"><article><p>A reader comment that is about as long as any paragraph.</p></article></section>
<aside>Read more</aside><footer>&copy; all of us, since quite a long time ago</footer></body></html>"""


def test_keeps_the_article_and_nothing_else():
    assert main_text(PAGE) == "A & B\n\nFirst paragraph, with a break é.\n\nShort.\n\nAfter the advert."


def test_plain_layout_without_article_element():
    page = "<div id=top-menu><a>x</a></div><div><h2>Title</h2><div>Some words of text.</div><div>More words.</div></div><div class='footer'>end</div>"
    assert main_text(page) == "Title\n\nSome words of text.\n\nMore words."


def test_odd_pages(spark):
    rows = [(1, None, "t"), (2, "", "t"), (3, "<p>cut off &amp", "t"), (4, "<nav><p>x", "t"), (5, "no markup", "t"),
            (6, "<p>a < b</p>", "t"), (7, "<article>" + "<p>long text</p>" * 20000, "t")]
    found = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert [found[i].main_text for i in range(1, 7)] == ["", "", "cut off &", "", "no markup", "a < b"]
    assert found[7].main_text.count("long text") == 20000 and found[7].text == "t"


def test_attribute_names_count_only_as_names():
    page = """<div><p><a href=/the-hidden-gem>A gem</a> and more.</p><p title="a hidden cost">What it costs.</p>
        <p><a href="?id=comments">See what readers say.</a></p><p data-x='>' hidden>Not this.</p></div>"""
    assert main_text(page) == "A gem and more.\n\nWhat it costs.\n\nSee what readers say."


def test_adverts_within_plain_blocks_cut_nothing_off():
    page = """<div class="site-nav"><a>Home</a></div><div>Title</div><div class="share-bar">Share this</div>
        <div>The first paragraph says a good deal about the matter at hand.</div><div>So does the second one, at some length.</div>
        <div class="ad">Buy now</div><div class="ad">Buy more</div><div>The end.</div>
        <div id="footer">Imprint</div><div>Top</div>"""
    text = main_text(page)
    assert text.startswith("Title\n\nThe first") and text.endswith("length.\n\nThe end.")


def test_time_grows_with_the_page_only():
    started = time.process_time()
    for piece in ("<a x ", "<a x='", '<a x="">', "<title>", "<!--", "<", "<p x=\"'\" ", "<!"):
        main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 60
