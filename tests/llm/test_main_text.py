import re
from html import unescape

from keelson.llm.main_text import main_text, matching, outline, page_main_texts, page_texts, parse


def test_parts_of_a_page():
    html = """<!DOCTYPE html><HTML><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header><h2>Site</h2></header><nav><ul><li><a>Menu</a></ul></nav><div class="cookie-notice">We use</div>
      <div id=sidebar>side</div><article data-x="a > b"><header><h1>Head&shy;line</h1></header>
      <p>One<b>two</b> &amp;&nbsp;three<br>four<p>five<!-- no --><script>if (a<b) "</p>"</script>
      <div class="ad">buy</div><form><p>send</form><ul><li>six<li>seven</ul><p>a < b</article>
      <section class="comments"><article>first!</article></section><footer>end</footer></body></html>"""
    assert main_text(html) == "Head­line Onetwo & three four five six seven a < b"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<div><p>no article</p>here") == "no article here"
    assert main_text('one<svg a="x>y" /> two<SVG/> three<svg a="/"><path/>no</svg> four') == "one two three four"
    assert main_text("plain") == "plain" and main_text("<p title='x>y") == main_text("<p title='x>y")
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_names_that_tell_of_a_layout_keep_the_article():
    for page in ('<div class="content has-sidebar"><article>story</article></div>', '<article class="post comments-open">story</article>',
                 '<div class="content has-sidebar"><p>story</div>', '<article><div class="text no-ads">story</div></article>',
                 '<div class="sidebar-container"><div id=sidebar>side</div><article>story</article></div>'):
        assert main_text(page) == "story"
    for name in ("sidebar", "cookie-notice", "site-footer", "ad_slot", "main-nav", "site-header", "x comments"):
        assert main_text(f'<div class="{name}">other</div><p>story') == "story"


def test_alignment_tells_same_from_varying():
    one, two = (outline(parse(f"<body><p class=a>{a}</p><div>x<p>{a}</p></div></body>")) for a in ("u", "v"))
    size, pairs = matching(one, two)
    assert size == 5
    assert {p: a == b for p, a, b in pairs if a or b} == {
        "/html/body/p.a": False, "/html/body/div": True, "/html/body/div/p": False}


def test_template_of_a_host_goes(spark):
    # pages made up for the test: a fixed claim that nothing marks as such, and varying text
    page = lambda i: f"<body><div class=claim>Best site</div><div class=story><h1>T{i}</h1><p>Story {i} &eacute;</p></div></body>"
    rows = [(i, f"https://user@A.example:80/{i}", page(i), "h") for i in range(12)]
    rows += [(50, "http://b.example/", page(0), "h"), (51, None, None, "h"), (52, "x", "", "h"), (53, "http://a.example/", page(3), "h")]
    frame = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, host string")
    got = [(r.page_id, r.text, r.n_chars) for r in page_texts(frame).collect()]
    wanted = [(i, f"T{i} Story {i} é") for i in range(12)] + [
        (50, "Best site T0 Story 0 é"), (51, ""), (52, ""), (53, "T3 Story 3 é"), (0, "T0 Story 0 é")]
    assert sorted(got) == sorted((i, t, len(t)) for i, t in wanted)
    assert page_texts(frame.limit(0)).collect() == []


def test_copies_on_a_host_keep_their_article(spark):
    # pages made up for the test: one article under changing menus and adverts
    marked = lambda i: f"<nav>Menu {i}</nav><article><h1>News</h1><p>One story</p></article><div>Advert {i}</div>"
    plain = lambda i: f"<nav>Menu {i}</nav><h1>News</h1><p>One story</p><div class=ad>Advert {i}</div>"
    rows = [(i, f"http://{name}.example/{i}", page(i)) for name, page in (("a", marked), ("b", plain)) for i in range(8)]
    rows += [(i, f"http://c.example/{i}", f"<article><h1>News</h1><p>Story {i}</p></article>") for i in range(8)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 24
    for r in got:
        assert r.text == (f"News Story {r.page_id}" if "//c" in r.url else "News One story")


def test_pages(spark, sf01):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = page_main_texts(spark, sf01).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = re.sub(r"<[/a-z0-9]+>", lambda m: "" if m[0] in ("<b>", "</b>") else " ", article)
        assert r.text == " ".join(unescape(blocks).split())
