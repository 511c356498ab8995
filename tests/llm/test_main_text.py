import pytest

from idlefunds.llm.main_text import extract, extract_main_text, settle

LONG = "The committee said on Monday that it was going to look at the matter again before the end of the year."

RUSSIAN = "Весной река поднялась выше обычного, и жители нижней улицы перенесли вещи на вторые этажи домов."
POLISH = "Wiosną rzeka podniosła się wyżej niż zwykle, więc mieszkańcy dolnej ulicy przenieśli rzeczy wyżej."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
        ("plain & simple text", "plain & simple text"),
        ("<div><a href=1>Home</a> <a href=2>News</a></div><p>Closed today.</p><p>Open at 9.</p>", "Closed today.\n\nOpen at 9."),
        (f"<p>{RUSSIAN}</p><p>{LONG}</p>", f"{RUSSIAN}\n\n{LONG}"),
        (f"<p>{RUSSIAN}</p>", RUSSIAN),
        (f"<ul><li><a href=1>Strona</a></ul><h1>Wiosna</h1><p>{POLISH}</p>", f"Wiosna\n\n{POLISH}"),
        (f"<article><h1><a href=1>A title</a></h1><p><a href=2>{LONG}</a></p><ul><li><a href=3>More</a></ul></article>", f"A title\n\n{LONG}"),
        ("<div>Imprint</div><article><p>Short.</p></article><div>Contact</div>", "Short."),
        (f"<p>{LONG}</p><p>So it was.</p><p>{LONG}", f"{LONG}\n\nSo it was.\n\n{LONG}"),
        (f"<body><div class='ad'>{LONG}</div><article><h1>A title</h1><p><b>First &amp; <i>second</i><br>line<p>Of.</article><footer>&copy; us</footer>", "A title\n\nFirst & second line\n\nOf."),
        (f"<header>{LONG}</header><main><h1>T</h1><form>{LONG}</form><p>a\n  b&nbsp;c</p></main><aside>{LONG}</aside>", "T\n\na b c"),
        (f"<article><p>{LONG}</p><section id='comments'><p>{LONG}</p></section></article>", LONG),
        (f"<div><p>{LONG}</p><ul><li><a href=1>One of the links to the pages that are in this list of links</a></li></ul></div>", LONG),
        (f"<script>var t = '</p>{LONG}'</script><style>p {{}}</style><!-- {LONG} --><p>{LONG}</p>", LONG),
        ("<article>Text with stray </div></p> tags</article></b>", "Text with stray\n\ntags"),
        ("<article><p>1 < 2 &am &#233; &bogus;</p></article>", "1 < 2 &am é &bogus;"),
        (f"<div class='has-sidebar'><p>{LONG}</p></div>", LONG),
        (f"<article class='has-sidebar'><section id='related-work'><h2 id='search'>Search</h2><p>{LONG}</p></section></article>", f"Search\n\n{LONG}"),
        (f"<article><div class='notice'>{LONG}</div><section id='login'><h2 id='navigation'>T</h2><p>{LONG}</p></section></article>", f"{LONG}\n\nT\n\n{LONG}"),
        (f"<div class='page sidebar'><div class='ad'>{LONG}</div><article><p>{LONG}</p><div class='ad'>{LONG}</div></article></div>", LONG),
        (f"<form id='aspnetForm'><p>x</p><main><p>{LONG}</p></main></form>", LONG),
        (f"<p>{LONG}</p><p>{LONG}</p><div class='sidebar'><article>{LONG}</article></div>", f"{LONG}\n\n{LONG}"),
        (f"<article><p>{LONG}</p></article><div class='cookie-banner'>{LONG}</div><ol class='comment-list'><li><article>{LONG}</article></ol>", LONG),
    ],
)
def test_extraction(html, text):
    assert extract(html) == text


def test_short_blocks_follow_their_nearest_neighbours():
    labels = [None, True, None, None, None, False, None]
    assert settle(labels, [False] * 7) == [True, True, True, True, False, False, False]
    assert settle([True, None, False], [False, True, False]) == [True, False, False]


def test_deeply_nested_pages_take_time_in_proportion():
    assert extract("<div>" * 50_000 + LONG + "</div></b>" * 50_000) == LONG


def test_columns_and_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, f"<p>{LONG}</p>", None), (2, f"<p>{LONG}</p>", None)], "page_id long, html string, text string")
    rows = extract_main_text(pages).collect()
    assert [(r.page_id, r.text) for r in rows] == [(1, ""), (2, LONG), (2, LONG)]


def test_given_pages_keep_exactly_their_article(spark, data_root):
    """The given pages hold their article in one element, so its text can be cut out by plain patterns."""
    import html
    import re

    from idlefunds.llm.main_text import page_main_text

    folder = str(data_root / "odd")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in page_main_text(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id] or "", re.S)
        parts = re.split("</?(?:p|h1)>", article[1]) if article else []
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert row.text == "\n\n".join(p for p in parts if p)
        assert row.n_chars == len(row.text)
