import pytest

from tidemark.llm.html_text import extract_main_text, main_text

LONG = "A made-up sentence that is long enough to stand out from menus and notices. " * 3

# Made-up pages, some with broken markup.
PAGES = [
    (f"<nav><ul><li>Home<li>News</ul></nav><article><h1>Title</h1><p>One &amp; <b>two</b>\n three"
     f"<p>{LONG}</article><footer>&copy; us</footer>", f"Title\nOne & two three\n{LONG.strip()}"),
    ("<article><p>x</p></article>", "x"),
    ("<main><p>Text<div class='comments'><p>first!</div><form>Search</form><p>more</main>",
     "Text\nmore"),
    ("<article><script>var t='</p>';</script><p>a<br>b</p><aside>ad</aside></article>", "a b"),
    (f"<div class='ad'>Buy<b>now</div><article><p>{LONG}</article><article>Teaser</article>",
     LONG.strip()),
    ("<article><ul><li class='promo'>buy<li>kept</ul></article>", "kept"),
    ("<article><p>a < b &lt;i&gt; &#233;&nbsp;c", "a < b <i> é c"),
    # A reader's reply inside the post; text of `main` around an article; two articles.
    (f"<article><p>Short post.</p><article><p>{LONG}</p></article><p>End.</article>",
     "Short post.\nEnd."),
    (f"<main><p>{LONG}{LONG}</p><article><p>{LONG}</article></main>",
     f"{LONG}{LONG}".strip() + f"\n{LONG.strip()}"),
    (f"<article><h2>One</h2><p>{LONG}</article><article><h2>Two</h2><p>{LONG[:120]}</article>",
     f"One\n{LONG.strip()}\nTwo\n{LONG[:120].strip()}"),
    ("<article><p class='notice-period'>30 days<p class='cookie-notice'>ok?</article>",
     "30 days"),
    (f"<div>{LONG}</div><article><p>Short.</p>" + "<p>Shorter." * 60 + "</article>",
     "Short." + "\nShorter." * 60),
    ("", ""), (None, ""), ("<html><body></body></html>", ""), ("plain text", "plain text")]


@pytest.mark.parametrize("html,expected", PAGES)
def test_main_text(html, expected):
    assert main_text(html) == expected


def test_without_regions_lines_that_stand_out_are_kept():
    links = "".join(f"<div><a href='/{i}'>link {i}</a></div>" for i in range(12))
    html = f"<body>{links}<div>{LONG}</div><div>{LONG}</div>{links}</body>"
    assert main_text(html).count(LONG.strip()) == 2
    assert "link 3" not in main_text(html)


def test_table_keeps_its_rows_and_columns(spark):
    rows = [(i, None, html, "old") for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES)}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_ratios_choose_between_regions():
    """An article that only lists links is left out, and dense text outside it is kept."""
    links = "".join(f"<li><a href='/{i}'>link {i}</a></li>" for i in range(12))
    listing = f"<article><ul>{links}</ul></article>"
    assert main_text(f"{listing}<article><p>{LONG}</article>") == LONG.strip()
    assert main_text(f"{listing}<div><p>{LONG}</p><p>{LONG}</p></div>") == "\n".join(
        [LONG.strip()] * 2)


def test_long_pages_are_read_whole():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000).count("\n") == 19_999
