"""Main text of web pages by two-pass block rules.

A page is read into blocks (paragraphs, headings, list items). The first pass
judges each block by itself: where it stands in the page, how much of it is
links, how long it is and how many of its words are stop words. The second pass
gives blocks that were too short to judge the label of their nearest judged
neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import read_table

#: Share of linked characters from which a block is navigation.
MAX_LINK_DENSITY = 0.5
#: Characters below which a block is too short to judge.
SHORT_CHARS = 70
#: Share of stop words from which a block is running text.
STOP_WORD_DENSITY = 0.25

#: Frequent words of several European languages.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can could do for from had has have he her his how i if in into is it
    its more not of on one or our out she so some such than that the their them then there these they this to up was we were
    what when which who will with would you your
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qu que qui sa
    se ses son sont sur un une vous
    aber als am auch auf aus bei bis das dass dem den der die ein eine einem einen einer er es für hat ich im ist mit nach nicht
    noch nur oder sich sie sind so über um und von vor war wie wir zu zum zur
    al como con del el ella ellos era esta este fue ha la las lo los más me muy no nos o para pero por se ser si sin sobre su sus
    también un una uno y ya
    che di da è gli ho il nel non per più sono uma não os com mais foi het een van dat niet zijn op te voor
    """.split()
)

#: Elements that never hold main text.
SKIPPED = frozenset(
    "nav footer aside head title script style noscript template button select option textarea iframe object svg canvas audio video dialog menu".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; every other element begins and ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Whole names in class, id and role that mark page furniture, without hyphens and underscores. Names that articles
#: use as well (related, search, social, notice, share) are left to the block rules.
FURNITURE = frozenset(
    """
    ad ads adsbygoogle adbanner adcontainer adslot adunit advert adverts advertisement advertising sponsored promo banner cookiebanner cookiebar
    cookieconsent cookienotice gdpr popup modal overlay newsletter newslettersignup subscribe signup login sidebar complementary menu mainmenu
    mobilemenu nav navbar navmenu mainnav sitenav navigation breadcrumb breadcrumbs toolbar pagination pager footer sitefooter pagefooter
    contentinfo siteheader pageheader masthead widget skiplink hidden
    """.split()
)
#: The same for readers' comments, which may be articles themselves.
COMMENTS = frozenset("comment comments commentlist commentbody commentsarea commentssection disqus disqusthread respond".split())
#: Elements whose id often repeats a title, such as "login" or "navigation".
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a page's article.
ARTICLE = frozenset(("article", "main"))


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    in_article: bool
    heading: bool
    listed: bool = False  # an item of a list
    furniture: frozenset[int] = frozenset()  # elements around it that are furniture unless they hold the article


class PageReader(HTMLParser):
    """Collects the text blocks outside elements that never hold main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, frozenset[int]]] = []  # element, whether it is skipped, and the numbers of furniture up to it
        self.n_open: Counter[str] = Counter()
        self.n_furniture = 0
        self.holders: set[int] = set()  # numbers of elements that hold an article
        self.skipped = self.articles = self.links = self.headings = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.articles > 0, self.headings > 0, self.n_open["li"] > 0, self.around()))
        self.parts, self.linked = [], 0

    def around(self) -> frozenset[int]:
        return self.open[-1][2] if self.open else frozenset()

    def count(self, tag: str, skipped: bool, by: int) -> None:
        self.n_open[tag] += by
        self.skipped += by * skipped
        self.articles += by * (tag in ARTICLE)
        self.links += by * (tag == "a")
        self.headings += by * bool(re.fullmatch("h[1-6]", tag))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in ("br", "img"):
            self.parts.append(" ")
        if tag in EMPTY:
            return
        # A new paragraph ends an open one, which may hold unclosed inline elements.
        if tag in ("p", "li") and self.n_open[tag]:
            last = len(self.open) - 1
            while self.open[last][0] in INLINE:
                last -= 1
            if self.open[last][0] == tag:
                self.close_from(last)
        names = {key: re.sub("[-_]", "", value or "").lower().split() for key, value in attrs if key in ("class", "id", "role")}
        comments = not COMMENTS.isdisjoint(name for some in names.values() for name in some) and not re.fullmatch("h[1-6]", tag)
        if tag in TITLED:
            names.pop("id", None)
        named = tag not in ("html", "body", *ARTICLE) and not FURNITURE.isdisjoint(name for some in names.values() for name in some)
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value or "") for key, value in attrs)
        # Elements within a line hold no article.
        skipped = tag in SKIPPED or tag == "header" and not self.articles or hidden or tag not in ("html", "body") and comments or named and tag in INLINE
        around = self.around()
        if not skipped and (named or tag == "form"):
            self.n_furniture += 1
            around |= {self.n_furniture}
        if tag in ARTICLE and not skipped and not self.skipped:
            self.holders |= self.around()
        self.open.append((tag, skipped, around))
        self.count(tag, skipped, 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def close_from(self, position: int) -> None:
        if self.around() != (self.open[position - 1][2] if position else frozenset()):
            self.end_block()
        for name, skipped, _ in self.open[position:]:
            self.count(name, skipped, -1)
        del self.open[position:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.n_open[tag]:
            position = len(self.open) - 1
            while self.open[position][0] != tag:
                position -= 1
            self.close_from(position)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len("".join(data.split()))


def judge(block: Block, page_has_article: bool, known_language: bool = True) -> bool | None:
    """Whether a block is main text by itself; None if it is too short to tell.

    Inside an article only list items count as navigation when they are links;
    a linked heading or paragraph belongs to the text. Stop words decide nothing
    in scripts and languages that have none in the list.
    """
    n_chars = len(block.text.replace(" ", ""))
    if page_has_article and not block.in_article:
        return False
    if block.linked > MAX_LINK_DENSITY * n_chars and (block.listed or not block.in_article):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    if block.in_article or words and (not known_language or 2 * sum(word[0] <= "\u024f" for word in words) < len(words)):
        return True
    return sum(word in STOP_WORDS for word in words) >= STOP_WORD_DENSITY * max(1, len(words))


def settle(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one.

    Of two equally near ones the main text wins, and a heading takes the label
    of what follows it. At least one label must be decided.
    """
    n = len(labels)
    before, after = [None] * n, [None] * n
    for order, nearest in ((range(n), before), (range(n - 1, -1, -1), after)):
        last = None
        for i in order:
            last = i if labels[i] is not None else last
            nearest[i] = last
    out = []
    for i, label in enumerate(labels):
        near = [j for j in (before[i], after[i]) if j is not None]
        if label is None and headings[i] and after[i] is not None:
            label = labels[after[i]]
        elif label is None:
            least = min(abs(i - j) for j in near)
            label = any(labels[j] for j in near if abs(i - j) == least)
        out.append(label)
    return out


def main_text(blocks: list[Block]) -> str:
    """The main text among the blocks, joined by empty lines."""
    has_article = any(block.in_article for block in blocks)
    labels = [judge(block, has_article) for block in blocks]
    if True not in labels:
        labels = [judge(block, has_article, known_language=False) for block in blocks]
    if True in labels:
        kept = settle(labels, [block.heading for block in blocks])
    else:
        # Only short blocks: all of them that aren't navigation.
        kept = [label is None for label in labels]
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract(html: str) -> str:
    """The main text of one page, its blocks joined by empty lines."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    outside = [block for block in reader.blocks if not block.furniture]
    text = main_text(outside)
    if reader.holders and not any(block.in_article for block in outside):
        # The article may stand in an element named like furniture, or only teasers do: the longer text is the page's.
        text = max(main_text([block for block in reader.blocks if block.furniture <= reader.holders]), text, key=len)
    return text


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``into`` (replacing one of that name).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, character references decoded, and white space inside
    a block made one space. Rows stay one to one; a NULL, empty or text-free
    page gives an empty text, and unclosed or stray tags end where their
    surroundings do. A page of nothing but short blocks keeps those that aren't
    links. Pages of any length are read whole.
    """

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((extract(page.as_py() or "") for page in pages), pa.string())

    return pages.withColumn(into, F.arrow_udf(texts, "string")(F.col(html_column)))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
