"""Main text of hand-made pages in unlike layouts, and of broken markup."""

from __future__ import annotations

import time

import pytest

from tablewash.llm.html_text import PageTree, extract_main_text, fit_node_model, main_texts, markup_events

TITLE = "How the old harbour was saved from the sea"
FIRST = "In the autumn of 1953 the harbour wall broke in two places, and the water reached the church within an hour."
SECOND = "The town council met the next morning, in the only dry room left, and voted to build a new wall of stone."
THIRD = "It took eleven years, three engineers and most of the money that the fishing fleet had earned since the war."
TEXT = "\n".join((TITLE, FIRST, SECOND, THIRD))
MENU = "<li><a href=/a>News</a></li><li><a href=/b>Sport</a></li><li><a href=/c>Weather</a></li><li><a href=/d>Travel</a></li>"
CELLS = "<a href=/a>News</a><br><a href=/b>Sport</a><br><a href=/c>Weather</a><br><a href=/d>Travel</a>"

LAYOUTS = {
    "semantic": f"<body><header><a href=/>The Gull</a></header><nav><ul>{MENU}</ul></nav><main><article><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></article></main><footer>&copy; The Gull</footer>",
    "named divs": f'<body><div id="header">The Gull</div><div class="menu"><ul>{MENU}</ul></div><div class="content"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div><div class="footer">&copy; The Gull</div>',
    "meaningless names": f'<body><div class="x1a"><ul class="k9">{MENU}</ul></div><div class="q7z"><div class="b2"><h1 class="u">{TITLE}</h1><div class="p0">{FIRST}</div><div class="p0">{SECOND}</div><div class="p0">{THIRD}</div></div></div><div class="x1b"><a href=/t>Terms</a> <a href=/p>Privacy</a></div>',
    "no names": f"<body><div><ul>{MENU}</ul></div><div><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div><div><a href=/t>Terms</a> <a href=/p>Privacy</a></div>",
    "table": f"<body><table><tr><td width=150>{CELLS}</td><td><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></td></tr></table>",
    "unclosed paragraphs": f"<body><ul class=nav>{MENU}</ul><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}<hr><div class=footer>&copy; The Gull</div>",
    "comments below": f"<body><article><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></article><section class=comments><h3>Comments</h3><div class=comment><p>My father drove one of the lorries that winter, and he never spoke of it again.</p></div><div class=comment><p>Lovely piece, thank you for writing it.</p></div></section>",
    "sidebar first": f'<body><div class="wrapper"><aside class="sidebar"><h3>Most read</h3><ul>{MENU}</ul></aside><section class="post"><header><h1>{TITLE}</h1></header><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></section></div>',
    "notice on top": f'<body><div class="cookie-notice"><p>We use cookies to make this site work for you.</p><button>Accept</button></div><div class="post-body"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div>',
    "advert between": f'<body><main><h1>{TITLE}</h1><p>{FIRST}</p><div class="advert"><p>Buy two coats and pay for one at Miller and Sons.</p></div><p>{SECOND}</p><p>{THIRD}</p></main>',
    "deep wrappers": f'<body><div><div><div><div class="c-17"><div><h1>{TITLE}</h1><div><p>{FIRST}</p><p>{SECOND}</p></div><p>{THIRD}</p></div></div></div></div></div><div class="share"><ul><li><a href=/f>Share</a></li></ul></div>',
    "form below": f'<body><article><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></article><form class="signup"><label>Your address</label><input name=m><p>One letter a week, no more.</p><button>Send</button></form>',
}


@pytest.fixture(scope="module")
def model():
    return fit_node_model()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(model, layout):
    assert main_texts([LAYOUTS[layout]], model) == [TEXT]


def test_odd_markup(spark, model):
    article = LAYOUTS["semantic"]
    odd = [f"<![foo[x]]><![ if x]>{article}", f"<!doctype html><?xml x?><!-- a > b -->{article}<!-- open", f"{article}<a href='", "", None, "just words", "a < b"]
    got = main_texts(odd, model)
    assert got[:5] == [TEXT] * 3 + ["", ""]
    rows = extract_main_text(spark.createDataFrame([(h, 1) for h in odd], "html string, text int")).collect()
    assert [r["text"] for r in rows] == got
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_events():
    page = "a<B CLASS='x>y' id=z>b &amp; c</b ><script>if (a<b) '</b>'</script><!--->d<!-- > -->e</ >f<br/>&#233;<i"
    assert list(markup_events(page)) == [
        ("text", "a", ""), ("start", "b", " CLASS='x>y' id=z"), ("text", "b & c", ""), ("end", "b", ""), ("start", "script", ""),
        ("text", "if (a<b) '</b>'", ""), ("end", "script", ""), ("text", "d", ""), ("text", "e", ""), ("text", "f", ""),
        ("start", "br", "/"), ("text", "é", ""),
    ]


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<!-- ", "<![ if x]>", "<div></b>", "< ", "<script>", "</"])
def test_time_in_proportion_to_the_page(part):
    start = time.monotonic()
    PageTree(part * 100_000)
    assert time.monotonic() - start < 10
