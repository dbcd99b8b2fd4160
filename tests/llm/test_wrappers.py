"""Article extraction from pages made up for the tests."""

from marketscout.llm import wrappers
from marketscout.llm.markup import read_page
from marketscout.llm.wrappers import Pattern, align, article_text, host_patterns, main_texts

SCHEMA = "page_id int, url string, html string, host string, text int, pattern string"


def texts(spark, pages):
    """Texts by page number, of pages given as (host, html)."""
    rows = [(n, f"http://{host}/{n}", html, "h", 1, "p") for n, (host, html) in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "text"]
    return [r.text for r in sorted(found.collect())]


def test_marked_articles(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>x="</p>";</script></head>
    <body class="with-sidebar"><header><h1>Site</h1></header><nav><a>Home</a></nav><div class="ad-top">Buy</div>
    <div class="cookie-notice">We use them</div><form><p>Search</p></form>
    <article><header><h1>A &amp; B&copy</h1></header><p>One<br>two  <b>three<p>1 < 2 &nbsp; &#233;</p>
    <ul><li>x<li>y <a href='/>'>z</a></ul><!-- <p>no --><aside>Also read</aside>
    <section id="comments"><article><p>First!</p></article></section><footer>Tags</footer></article>
    <footer>&copy; us</footer></bo"""
    expected = "A & B©\nOne two three\n1 < 2 é\nx\ny z"
    assert texts(spark, [("a.test", page), ("b.test", ""), ("b.test", None), ("b.test", "just text")]) == [
        expected, "", "", "just text",
    ]


def test_pages_of_a_host_show_what_their_template_is(spark):
    def page(n, extra=""):
        links = "".join(f"<li><a href=/{k}>Topic {k} of {n}</a></li>" for k in range(n % 4 + 2))
        body = "".join(f"<p>Paragraph {k} of story {n} says more than a line.</p>" for k in range(n % 3 + 1))
        return (
            f"<body><div><ul>{links}</ul></div><div><h1>Story {n}</h1><div>Our paper costs nothing.</div>{body}{extra}"
            f"</div><div><span>Printed in Springfield</span></div></body>"
        )

    made = [("plain.test", page(n, "<blockquote>Quote</blockquote>" if n == 4 else "")) for n in range(7)]
    for n, text in enumerate(texts(spark, made)):
        lines = [f"Story {n}", *(f"Paragraph {k} of story {n} says more than a line." for k in range(n % 3 + 1))]
        assert text.split("\n") == lines + ["Quote"] * (n == 4)


def test_copies_keep_their_text(spark):
    page = "<body><article><h1>Same</h1><p>The same story.</p></article></body>"
    assert texts(spark, [("copies.test", page)] * 5) == ["Same\nThe same story."] * 5


def test_patterns_do_not_depend_on_how_pages_are_dealt(spark, monkeypatch):
    rows = [(n, None, f"<body><h1>{n}</h1>{'<p>a</p>' * (n % 3)}<h2>c</h2>{'<pre>b</pre>' * (n % 2)}</body>", "one", 1, "") for n in range(40)]
    monkeypatch.setattr(wrappers, "ALIGNED_AT_ONCE", 2)
    for parts in (1, 9):
        pages = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        (found,) = host_patterns(pages).collect()
        assert found.pages == 40
        pattern = wrappers._pattern(found.pattern)
        assert pattern.expression() == "page(body(h1(#) p(=)* h2(=) pre(=)?))"
    assert main_texts(pages.limit(0)).count() == 0


def test_deep_and_unclosed_markup_loses_no_text():
    page = read_page("<div>" * 5_000 + "deep" + "<p>" * 300 + "end <a title=\"x>y" + "</div>" * 9)
    pattern = Pattern("page")
    align(pattern, page.inside, True)
    assert article_text(page, pattern, 1) == "deep\nend y"
