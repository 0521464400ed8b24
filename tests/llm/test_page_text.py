"""What stays of a page's article, and pages with broken markup. All pages are made up."""

import time

import pytest

from hangar.llm.html_text import extract_text, main_text

PROSE = "<p>" + "Plain words of an article that goes on for a while, with a clause or two. " * 4 + "</p>"


@pytest.mark.parametrize("part, lines", [
    ("<h2 id='search'>Search</h2><p>One.</p>", ["Search", "One."]),
    ("<h2 id=related-work>Related work</h2>", ["Related work"]),
    ("<section id='related-work'><h2>Related work</h2><p>Two.</p></section>", ["Related work", "Two."]),
    ("<div class='section' id='navigation'><p>Three.</p></div>", ["Three."]),
    ("<p><a href=x>Only a link</a></p>", ["Only a link"]),
    ("<table><tr><td><a href=x>First link</a></td><td>4</td></tr><tr><td><a href=y>Second</a></td></tr></table>",
     ["First link", "4", "Second"]),
    ("<p title='5 > 4' class=\"x\"\">Stray quote</p><p>Six.</p>", ["Stray quote", "Six."]),
    ("<div class='ad'>Buy</div><section id='ads'>Buy more</section><div id='share'>Share</div>", []),
    ("<section id='comments'><p>First!</p></section><nav><a href=x>Menu</a></nav><aside>Beside</aside>", []),
])
@pytest.mark.parametrize("around", ["article", "main"])
def test_article_keeps_all_but_furniture(part, lines, around):
    page = f"<body><ul class=menu><li><a href=x>Home</a></ul><{around}>{PROSE}{part}{PROSE}</{around}><footer>Us</footer></body>"
    assert main_text(page).split("\n")[1:-1] == lines


@pytest.mark.parametrize("piece, end", [("<a ", '"'), ("<font>", ""), ("<b><p>", "</i>"), ("<td><font><li>", ""), ("</b><i>", ""),
                                        ("<div class=sidebar>", "x"), ("<a b= ", ""), ("<!-- ", ""), ("<p class='", "")])
def test_broken_pages_take_linear_time(piece, end):
    begin = time.perf_counter()
    main_text(f"<article>{PROSE}" + piece * (300_000 // len(piece)) + end)
    assert time.perf_counter() - begin < 20  # a second or two; minutes if each piece looked at all others


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "u", f"<article>{PROSE}</article>", "x", 5)] * 2 + [(None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_text(pages).collect()
    assert sorted(r.n_chars for r in found) == [0, *[len(main_text(rows[0][2]))] * 2]
