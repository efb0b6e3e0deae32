import time

from adoptly.llm import html_extraction as he

LAYOUT = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy now</div><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies</div>
<div class="post-{n} body"><h1>Title &amp; more</h1><p><b>First&nbsp;line
 wraps.<br><p>Second &lt;one&gt;.</p><ul><li>Item</li></ul></div>
<div id="comments"><p>Reader says a very long thing that is longer than the whole article could ever be, really.</p></div>
<form><p>Sign up</p></form><aside>Side</aside><footer>&copy; me</footer></body></html>"""
WANT = "Title & more\nFirst line wraps.\nSecond <one>.\nItem"


def test_layout_without_boilerplate(spark):
    rows = [(i, f"https://Site.example/{i}", LAYOUT.format(n=i)) for i in range(5)]
    rows += [(10, "https://site.example/x", None), (11, None, ""), (12, "x", "plain &amp; text"), (13, "https://b.example", "<div><p>a<div>b</div>c"),
             (13, "https://b.example", "<div><p>a<div>b</div>c")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, path int")
    got = he.extract_main_text(df).collect()
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in range(5)] == [WANT] * 5
    assert (text[10], text[11], text[12], text[13]) == ("", "", "plain & text", "a\nb\nc")
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert he.extract_main_text(df.limit(0)).count() == 0


def test_host_consensus_overrules_an_odd_page(spark):
    page = "<body><div class='main'><p>{}</p></div><div class='extra'><p>{}</p></div></body>"
    rows = [(i, "http://h.example/", page.format("real text " * 20, "short")) for i in range(6)]
    rows.append((9, "http://h.example/", page.format("brief", "filler " * 50)))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in he.extract_main_text(df).collect()}[9] == "brief"


def test_article_header_keeps_its_title():
    blocks = he.read_blocks("<header>Site</header><article><header><h1>Head</h1></header><p>Body</p></article>")
    assert [b.text for b in blocks] == ["Head", "Body"]


def test_title_and_lead_beside_the_text_are_kept(spark):
    text = "Running text of the page. " * 80
    pages = [f"<body><div class=page><article><h1>A title</h1><p>A lead</p><div class=content><p>{text}</p></div></article>"
             "<div class=bio><p>About the site</p></div></div></body>",
             f"<body><div class=page><article><div class=content><p>{text}</p></div></article></div></body>",
             f"<body><div class=post><div class=top><h1>A title</h1></div><div class=text><p>{text}</p></div></div><div class=more>More</div></body>"]
    df = spark.createDataFrame([(i, f"http://{'b' if i == 2 else 'a'}.example/", p) for i, p in enumerate([*pages, pages[1]])],
                               "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n") for r in he.extract_main_text(df).collect()}
    assert got == {0: ["A title", "A lead", text.strip()], 1: [text.strip()], 2: ["A title", text.strip()], 3: [text.strip()]}


def test_only_whole_class_names_mark_boilerplate():
    kept = ["<html class='cookies'><body class='no-sidebar'>{}</body></html>", "<body class='sidebar'><main class='widget'>{}</main></body>",
            "<article class='related'>{}</article>", "<div class='has-sidebar'>{}</div>",
            "<article><header class='entry-header'>{}</header></article>", "<main><header class='header'>{}</header></main>",
            "<div class='post-header'>{}</div>"]
    assert [[b.text for b in he.read_blocks(page.format("<p>Text</p>"))] for page in kept] == [["Text"]] * len(kept)
    dropped = ["sidebar", "cookie-notice", "site-footer", "share_buttons", "post-comments", "big ad-slot-3"]
    assert [he.read_blocks(f"<article><div class='{name}'><p>Text</p></div></article>") for name in dropped] == [[]] * len(dropped)


def read(page):
    return [b.text for b in he.read_blocks(page)]


def test_words_inside_attributes_hide_nothing():
    assert read('<article data-title="A hidden gem"><p title="The hidden valley">One</p><p style="overflow: hidden !important">Two</p>'
                '<p data-id="comments">Three</p></article>') == ["One", "Two", "Three"]
    assert read("<p hidden>a</p><p>b</p><div hidden>c</div><div style='color:red; DISPLAY : none'>d</div><div aria-hidden=true>e</div>") == ["b"]
    assert read("<p class=ad>Buy<p>One<p>Two") == ["One", "Two"]


def test_broken_tags():
    assert read("<p>It<img alt=5'>s</p><p>here's</p>") == ["Its", "here's"]
    assert read('<p title="open>One</p><p>Two</p>') == ["One", "Two"]
    assert read("<p>1 < 2 <b>and</b> 3 > 2</p>text<div cla") == ["1 < 2 and 3 > 2", "text"]
    assert read("a<!-->b<!-- c -->d<![CDATA[<e>]]></ f>g<!-- h") == ["abd<e>g"]
    assert read("<script>x</scripted></SCRIPT >y<style>") == ["y"]


def test_time_grows_with_the_page_only():
    pieces = ["<a ", "<div>", "<div class=x>a</p>", "</b>", '<p title="', "<!--", "<i class=ad>", "<div>x</section>", "&amp", "<a b='", "<script "]
    for piece in pieces:
        times = []
        for size in (200_000, 2_000_000):
            start = time.perf_counter()
            blocks = he.read_blocks(piece * (size // len(piece)))
            he.text_within(blocks, "body")
            he.main_containers(blocks)
            times.append(time.perf_counter() - start)
        assert times[1] < 30 * times[0] + 0.5, piece


def test_many_hosts_are_joined_with_salts(spark, monkeypatch):
    rows = [(i, f"http://h{i % 3}.example/", f"<div class=c{i}><p>text {i}</p></div>") for i in range(12)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    monkeypatch.setattr(he, "BROADCAST_ROW_LIMIT", 1)
    assert sorted(r.text for r in he.extract_main_text(df).collect()) == sorted(f"text {i}" for i in range(12))
