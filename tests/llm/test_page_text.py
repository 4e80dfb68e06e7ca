import html
import re

import pytest

from cardlens.llm.page_text import extracted_pages, main_text, page_texts

# All pages and texts here are made up for the tests.
LONG = "The river rose in the night, and by morning the lower road was closed. Nobody was hurt, the council said."
NEXT = "Repairs will take a week; buses run by the upper road until then, every half hour."


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main>{}</main>", '<div id="content">{}</div>', '<div class="post-body with-sidebar-x">{}</div>', "{}"])
def test_keeps_the_article_and_nothing_else(wrap):
    body = f"<h1>High water</h1><p>{LONG}</p><p>Short one.</p><h2>Roads</h2><p>{NEXT}</p>"
    page = f"""<!DOCTYPE html><html><head><title>High water</title><style>p{{x:1}}</style><script>var a="</p><p>no";</script></head>
    <body class="has-sidebar"><header><h2>The Daily Valley, your paper since 1901.</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this site better for you. Accept all of them, please, now.</p></div>
    {wrap.format(body)}
    <div class="ad">Buy now, and save a lot, on everything, today!</div><form><p>Write to us, we read it all, truly.</p><button>Send</button></form>
    <aside><p>Most read: the bridge, the mayor, and the goat. It is a long list.</p></aside>
    <section id="comments"><p>I saw it too, it was high, very high, and brown. What a night that was!</p></section>
    <noscript>Turn on scripts.</noscript><footer>&copy; 2020, all rights reserved, by us.</footer></body></html>"""
    assert main_text(page) == f"High water\n{LONG}\nShort one.\nRoads\n{NEXT}"


def test_comments_and_adverts_inside_the_article_go():
    page = f'<article><p>{LONG}</p><div class="advert">Buy.</div><p>{NEXT}</p><div class="post-comments"><p>{NEXT}</p></div></article>'
    assert main_text(page) == f"{LONG}\n{NEXT}"


def test_markup_and_white_space():
    assert main_text("<p>a &lt;b&gt; &amp;\n\t c<b>d</b> <i>e</i><br>f<p>\u00e9&#33;&hellip; 1 < 2") == "a <b> & cd e f\n\u00e9!\u2026 1 < 2"
    assert main_text("<ul><li>one<ul><li>two</ul>three<li>four</ul>") == "one\ntwo\nthree\nfour"
    assert main_text("<table><tr><td>x<td>y<tr><td>z</table>") == "x\ny\nz"
    assert [main_text(p) for p in (None, "", "  ", "<p></p>", "<script>x", "<!-- x -->", "<nav>x</nav>", "plain")] == [""] * 7 + ["plain"]


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", "<p>one</p>", 5), (1, "u", "<p>one</p>", 5), (None, None, None, None), (2, "v", "<article>" + "<p>w w.</p>" * 50_000, 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, extracted_pages(df).collect()), key=str)
    long_text = "\n".join(["w w."] * 50_000)
    assert got == sorted([(1, "u", "one", 3), (1, "u", "one", 3), (None, None, "", 0), (2, "v", long_text, len(long_text))], key=str)
    assert extracted_pages(df.limit(0)).count() == 0


def test_stored_pages_keep_their_article(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sources = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in page_texts(spark, folder).collect():
        inside = re.search(r"<article>(.*?)(</article>|$)", sources[row.page_id], re.S)
        blocks = re.split(r"</?p>|</?h1>", inside.group(1)) if inside else []
        plain = [" ".join(re.split(r"[\x20\x09-\x0D]+", html.unescape(re.sub(r"<br>|</?b>", " ", b)).strip(" \n"))) for b in blocks]
        assert row.text.split() == " ".join(plain).split()
