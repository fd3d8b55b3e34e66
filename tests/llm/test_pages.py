"""Page text and URL rules on small pages, made up for the tests."""

import time

import pytest

from strata.llm import page_text, url_rules

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First
 <b>bold</b>&nbsp;text.<p>Second<br>line</p><div class="ad">Buy</div><form><input></form></article><aside>Side</aside>
<section id="comments"><p>Nice!</p></section><footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, "https://a.com/x", PAGE), (2, None, None), (3, "x", ""), (4, "https://a.com/y", "just <i>text</i> < 5"), (1, "https://a.com/x", PAGE)],
                                  "page_id int, url string, html string")
    got = sorted((r.page_id, r.text) for r in page_text.extract_text(pages).collect())
    article = "Title & more\nFirst bold text.\nSecond\nline"
    assert got == [(1, article), (1, article), (2, ""), (3, ""), (4, "just text < 5")]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_text_that_all_pages_of_a_site_share_is_cut(spark):
    page = "<body><div class='top'>All about birds</div><div class='body'><p>Story {0} about bird {0}</p></div></body>"
    pages = spark.createDataFrame([(k, "http://birds.org/", page.format(k)) for k in range(20)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {k: f"Story {k} about bird {k}" for k in range(20)}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_copies_of_a_page_are_no_boilerplate(spark, tag):
    page = f"<body><div class='top'>All about birds</div><{tag}><p>Story {{0}} about bird {{0}}</p></{tag}></body>"
    pages = spark.createDataFrame([(k, "http://birds.org/", page.format(max(k, 75))) for k in range(100)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {k: f"Story {max(k, 75)} about bird {max(k, 75)}" for k in range(100)}


@pytest.mark.parametrize("wrapper, article", [
    ("div class='content has-sidebar'", "article"), ("div class='page no-sidebar'", "main"), ("div class='notice'", "article"), ("form", "article"),
    ("div class='sidebar'", "article"), ("main", "article class='social'"), ("div", "article class='legal'")])
def test_containers_of_the_article_stay(wrapper, article):
    end = lambda tag: f"</{tag.split()[0]}>"
    page = f"<{wrapper}><{article}><p>Story</p><div class='ad'>Buy</div>{end(article)}<section id='comments'><article>Nice!</article></section>{end(wrapper)}"
    assert [text for _, text, inside in page_text.page_blocks(page) if inside][0] == "Story"
    assert "Buy" not in str(page_text.page_blocks(page))
    if "'sidebar'" not in wrapper:
        assert "Nice" not in str(page_text.page_blocks(page))


RULES = [("com", "/", "allow"), ("shop.com", "/x/", "block"), ("a.shop.com", "/x/", "allow")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.shop.com/x/1?q", "www.shop.com", "/x/1", "shop.com/x/", "block"), ("http://b.a.shop.com/x/", "b.a.shop.com", "/x/", "a.shop.com/x/", "allow"),
    ("http://myshop.com/x/", "myshop.com", "/x/", "com/", "allow"), ("http://com", "com", "", None, "allow"), ("http://com/#/x", "com", "/", "com/", "allow"),
    (None, "", "", None, "allow"), ("shop.com/x/", "", "", None, "allow"), ("http://e.org/?u=http://shop.com/x/", "e.org", "/", None, "allow")])
def test_longest_rule_wins(spark, url, host, path, rule, verdict):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, url, "clash")], "page_id int, url string, host string")
    assert url_rules.judge_urls(pages, rules).select("host", "path", "rule", "verdict").first() == (host, path, rule, verdict)


def test_cascade_is_exact(spark):
    keys = spark.range(3000).selectExpr("cast(id as string) as key")
    listed = keys.where("cast(key as int) % 3 = 0")
    member = url_rules.cascade(listed, keys)
    wrong = keys.where(member(keys.key) != (keys.key.cast("int") % 3 == 0))
    assert wrong.count() == 0
    assert keys.where(url_rules.cascade(keys.limit(0), keys)(keys.key)).count() == 0


def test_malformed_pages_take_little_time_and_keep_their_text():
    # Broken markup, made up for the test, of about a megabyte each.
    pages = ["<a " * 300_000, '<a href="' * 100_000 + ">", "<div><button>" * 80_000, "<a 'x" * 200_000, "<select><p>x" * 90_000, "<" * 1_000_000]
    begin = time.process_time()
    for page in pages:
        page_text.page_blocks(page)
    assert time.process_time() - begin < 30
    text = lambda page: " ".join(t for _, t, _ in page_text.page_blocks(page))
    assert text("<div>a<button>b</div><p>c<iframe src=x>d<p>e<script>f") == "ab cd e"
    assert text("<div>a<button>b</button>c<!-- > d") == "ac"
    assert text('<p title="a > b">c<p title="d>e<p>f') == "c e f"
