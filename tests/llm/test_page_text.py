"""Article text of small pages made up for the tests."""

import pytest

from shelfwise.llm.page_text import extract_pages, main_text

LONG = "The winter market of the old town is open again, and the people come for the lights and the music in the evening."
MENU = "<nav><ul><li><a href='/a'>Start</a></li><li>News</li></ul></nav>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<html><head><title>T</title></head><body>{MENU}<article><h1>Market</h1><p>{LONG}<p>Short.</article><footer>Imprint</footer>", f"Market\n{LONG}\nShort."),
        (f"<div class='cookie-notice'>We use cookies.</div><h1>A</h1><p>{LONG}</p><p>End.</p><div id=comments><p>{LONG}</p></div>", f"A\n{LONG}\nEnd."),
        (f"<p>{LONG}</p><p><a href=x>More stories</a></p><p><a href=y>Even more</a></p><p>Open</p><p><a href=z>Last</a></p>", LONG),
        ("<article><p>Fish &amp; chips &lt;b&gt; caf&eacute;&#33;</p><script>if (a<b) x('</p>')</script></article>", "Fish & chips <b> café!"),
        ("<article><header><h1>Title</h1></header><p>a<b>b</b>c<br>d \n\t e</p><form>Name <input></form></article>", "Title\nabc d e"),
        (f"<article><p>{'漢字かな' * 30}</p><p>12</p></article>", f"{'漢字かな' * 30}\n12"),
        ("<article><p>cut off <b>here", "cut off here"),
        ("plain words", "plain words"),
        ("", ""),
        (MENU, ""),
    ],
)
def test_text_of_the_article(html, text):
    assert main_text(html) == text


def test_every_page_gives_a_row(spark):
    long = "".join(f"<p>{LONG} {k}</p>" for k in range(20_000))
    pages = [(1, "u", None, "x"), (2, None, "", "x"), (3, "v", long, None), (3, "v", long, None), (None, None, "<p>a</p>", None)]
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.url or "", r.n_chars) for r in found) == [(0, "", 1), (1, "u", 0), (2, "", 0), *[(3, "v", len(main_text(long)))] * 2]
    assert main_text(long).count("\n") == 19_999
