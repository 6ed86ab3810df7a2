"""Main texts of web pages. All pages are made up for the tests."""

import random

from klaxon.llm.page_text import PageLines, page_text, shared

FRAME = (
    "<html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><div>Site name</div><div>Home</div>{}"
    "<div>All rights reserved</div></body></html>"
)


def lines(html):
    found = PageLines(html).lines
    return found["article"], found["open"]


def test_markup_decides():
    html = (
        "<!DOCTYPE html><html><head><title>T</title><script>var x='</p><p>';</script></head><body><header>Top</header><nav><li>Home</nav>"
        "<!-- x --><div class='AdBox ad-1'>Buy<p>now</div><form><article class='post'><header><h1>A &amp;  B&quot</h1></header>"
        "<p><b>One<br>two <i>th</i>ree</b><p>four<aside>see also</aside><form>mail?</form><ul><li>x<li>y</ul><div id='reader-comments'>"
        "<article>me</article></div></article></form><div role=dialog>cookies</div><footer>end</footer>"
    )
    assert lines(html) == (['A & B"', "One", "two three", "four", "x", "y"], [])
    assert lines("<article>cut off <b>in a ta") == (["cut off in a ta"], [])
    assert lines("<p class=ad>buy<p>text</b></div> on") == ([], ["text", "on"])
    assert lines("<main><article class=teaser>no</article><p>yes") == (["yes"], [])
    assert lines("") == ([], [])


def test_shared_is_a_longest_common_subsequence():
    pick = random.Random(2)
    for _ in range(200):
        a, b = (pick.choices("abcd", k=pick.randrange(12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = shared(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and found == sorted(set(found))
        assert all(a[i] in rest for i in found)


def test_neighbours_show_the_template(spark):
    rows = [(i, f"http://News.example/a/{i:03d}", FRAME.format(f"<div>Story {i}</div><div>tail {i}</div>")) for i in range(40)]
    rows += [(40, "http://news.example/a/007?ref=x", rows[7][2]), (50, "http://alone.example/", FRAME.format("<p>Only one")), (51, None, "<p>no url"), (52, "http://[bad", "<p>bad url")]
    rows += [(53, "http://news.example/a/1", None), (54, "http://news.example/a/2", ""), (55, "http://news.example/a/003/x", "<article>marked</article><div>Home</div>"), (None, "http://news.example/b", None)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, main string").repartition(5)
    found = page_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert len(texts) == len(rows)
    for i in range(40):
        assert texts[i] == f"Story {i} tail {i}"
    assert texts[40] == texts[7]
    assert texts[50] == "Site name Home Only one All rights reserved"
    assert (texts[51], texts[52], texts[53], texts[54], texts[55], texts[None]) == ("no url", "bad url", "", "", "marked", "")
    assert page_text(pages.where("false")).count() == 0


def test_marked_articles_are_compared_too(spark):
    """An article that every page of a site has is part of its template; one with a line of its own stays whole."""
    html = "<article>Welcome<p>Open daily</article><div>Home</div><article><h1>Story {}</h1><p>Open daily<p>More soon</article>"
    rows = [(i, f"http://site.example/{i}", html.format(i)) for i in range(9)]
    # The same article under other addresses, and pages whose only article is the same in another dress.
    rows += [(9 + i, f"http://site.example/8?ref={i}", rows[8][2]) for i in range(3)]
    rows += [(20 + i, f"http://copies.example/{i}", f"<nav>{i}</nav><article>All alike</article>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    texts = {r.page_id: r.text for r in page_text(pages.unionByName(pages.where("page_id = 1"))).collect()}
    want = {i: f"Story {min(i, 8)} Open daily More soon" for i in range(12)}
    assert texts == want | {20 + i: "All alike" for i in range(3)}
