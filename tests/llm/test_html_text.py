"""Main text of small made-up pages."""

import time

from tablewright.llm.html_text import extract_text, main_text

ARTICLE = ["The mill by the river was built two centuries ago and still grinds flour on market days.",
           "Visitors can watch the wheel turn, and buy bread &amp; cakes that are baked next door.",
           "It closes in winter."]
PAGE = f"""<!DOCTYPE html><html><head><title>Mill</title><style>p {{ color: red }}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site work as well as it possibly can for you and others.</div>
<article><h1>The old mill</h1><p>{ARTICLE[0]}</p><p>{ARTICLE[1]}</p>
<script>var a = "<p>not text</p>";</script><p>{ARTICLE[2]}</p></article>
<div class="comments"><p>What a lovely place, we went there last year with the whole family and the dog.</p></div>
<footer>All rights reserved by the people who wrote this page, in this country and in others.</footer></body></html>"""


def test_article_is_kept_and_the_rest_goes():
    assert main_text(PAGE) == " ".join(["The old mill", *ARTICLE]).replace("&amp;", "&")


def test_wrappers_named_like_asides_keep_their_article():
    want = main_text(PAGE)
    for name in ("layout has-sidebar", "elementor-widget"):
        page = PAGE.replace("<nav>", f'<div class="{name}"><nav>').replace("</footer>", "</footer></div>")
        assert main_text(page) == want
        assert main_text(page.replace("article>", "section>")) == want


def test_self_closing_drawings_are_empty():
    for drawing in ('<svg/>', '<svg class="a>b" width="1" />', '<svg width="1"><path d="M0"/></svg>'):
        page = PAGE.replace("<article>", f"<article>{drawing}")
        assert main_text(page) == main_text(page + "<svg></svg>") == main_text(PAGE)


def test_forms_around_a_page_keep_its_article():
    page = PAGE.replace("<body>", "<body><form action='/'>").replace("</body>", "</form></body>")
    assert main_text(page) == main_text(PAGE)
    sign_up = "<form><p>Leave us your address and we will write to you each week about new mills.</p></form>"
    assert main_text(PAGE.replace("</article>", f"{sign_up}</article>")) == main_text(PAGE)


def test_links_and_short_texts_inside_an_article_stay():
    links = "".join(f"<li><a href='/{i}'>Mill {i}</a></li>" for i in range(8))
    for element in ("article", "div"):
        page = PAGE.replace("article>", f"{element}>")
        end = f'</{element}>\n<div class="comments"'
        more = page.replace(end, f"<ul>{links}</ul><p>Go soon.</p>{end}")
        assert more != page
        assert main_text(more) == " ".join([main_text(PAGE), *[f"Mill {i}" for i in range(8)], "Go soon."])
    assert main_text(PAGE.replace("</article>", f"<ul>{links}</ul></article>")).endswith("Mill 7")


def test_comments_marked_up_as_articles_go():
    page = PAGE.replace("<p>What", "<article class='comment'><p>What").replace("dog.</p>", "dog.</p></article>")
    assert main_text(page) == main_text(PAGE)


def test_time_grows_with_the_page_alone():
    def seconds(n):
        start = time.process_time()
        main_text("<div class='ad'>" * n + "<p>text</p>" + "</div>" * n + "<section class='ad'>" * n)
        return time.process_time() - start

    assert seconds(16_000) < 12 * max(seconds(4_000), 0.01)


def test_empty_null_and_very_long_pages(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "a"), (2, "", "b"), (3, "<nav>Home</nav>", "c"), (4, f"<p>{long_text}</p>", "d"), (5, PAGE, "e"),
            (5, PAGE, "e")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r.page_id, r.n_chars, r.text) for r in extract_text(pages).collect())
    assert [n for _, n, _ in got[:4]] == [0, 0, 0, 999_999]
    assert got[4] == got[5] and got[4][2].startswith("The old mill The mill by the river")
    assert extract_text(pages.limit(0)).count() == 0
