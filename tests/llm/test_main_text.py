from tidepool.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; U</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>gone</p> --><div class="ad top">buy</div>
<div class="wrap"><div class="story-{n}">{article}</div><aside>side</aside><div id="comments"><p>{comment}</p></div></div>
<form><p>search</p></form><footer>&copy; host</footer></body></html>"""


def texts(spark, rows):
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    return {r.page_id: r.text for r in found.collect()}


def test_article_only(spark):
    article = "<h1>Head\n line</h1><p><b>One &lt;b&gt; &amp;amp; two<br>three<p>Four<ul><li>five<li>six</ul>tail<table><tr><td>a<td>b</table>"
    wanted = "Head line\n\nOne <b> &amp; two three\n\nFour\n\nfive\n\nsix\n\ntail\n\na b"
    rows = [(i, f"https://Host.example:80/{i}", PAGE.format(n=i, article=article, comment="me too"), "x") for i in range(5)]
    # A short article beside a long widget that only the other pages of the host give away.
    rows += [(5, "http://host.example/x", PAGE.format(n=9, article="<p>Short.", comment="").replace("<aside>", "<div><p>" + "promise " * 50 + "</p></div><aside>"), "x")]
    found = texts(spark, rows)
    assert all(found[i] == wanted for i in range(5))
    assert found[5] == "Short."


def test_nested_articles(spark):
    """Headline and lead belong to the text, also outside of the container with most of it."""
    inner = "<h1>Head</h1><p>Lead.</p><div class='body'><p>" + "story " * 50 + "</p></div>"
    around = ["<article>{}</article>", "<main><div class='[&>p]:mt'>{}</div></main>", "<div class='post'>{}</div>", "<main><article><section>{}</section></article><p>Other.</p></main>"]
    rows = [(10 * i + n, f"http://host{i}/{n}", f"<body><nav>menu</nav>{outer.format(inner)}<div>widget</div></body>", "") for i, outer in enumerate(around) for n in range(3)]
    assert set(texts(spark, rows).values()) == {"Head\n\nLead.\n\n" + ("story " * 50).strip()}


def test_odd_pages(spark):
    rows = [(1, None, None, ""), (2, "not a url", "", ""), (3, "http://h", "plain < text", ""), (4, "http://h", "<p class='a>open " + "x" * 50, ""),
            (5, "http://i", "<nav>only a menu</nav>", ""), (6, "http://j", "<div>" * 3000 + "deep", ""), (7, "http://k", "<p>" + "long text " * 100_000, ""),
            (8, "http://l", "<p>cut &am<scr", "")]
    found = texts(spark, [*rows, rows[2]])
    assert (found[1], found[2], found[3], found[5], found[6]) == ("", "", "plain < text", "", "deep")
    assert len(found[7]) == 999_999 and found[8].startswith("cut &am")
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_deeply_nested_pages(spark):
    deep = "<div>" * 100_000 + "<p>The text.</p>" + "</div>" * 100_000
    each = "".join(f"<div>word{i} " for i in range(20_000))
    found = main_text.main_text(spark.createDataFrame([(1, "http://a.example", deep), (2, "http://b.example", each)], "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "The text." and texts[2].endswith("word19999")
