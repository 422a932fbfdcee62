"""Extract the main text of a web page by scoring its element tree.

Every paragraph earns points for its length and its commas and passes them to the
elements around it, less with each level. An element loses points for text that
sits in links. Parts that are marked as something else by their tag, role or
class name (menus, footers, sidebars, adverts, forms, reader comments and the
like) pass on a twentieth of their points, so that they don't win, but a form or a
"widget" around a whole page doesn't hide it.

The article is the best element, or the ``article`` or ``main`` around it, or else
the element that holds its other sections too, with those beside it that look the
same. Marked parts inside it go. What remains is split into blocks (paragraphs,
headings, list items, cells), with white space joined to single spaces.

Time grows with the length of the page: elements nested deeper than ``_DEEPEST``
end where the next one starts, as in browsers, and keep their text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import texts
from tidemark.sources.tables import read_table

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BOXES = set("article aside body center details div footer form header html main nav section".split())
_BLOCKS = _HEADINGS | _BOXES | set("""address blockquote caption dd dialog dl dt fieldset figcaption figure hr legend li
    menu ol option p pre summary table tbody td tfoot th thead tr ul""".split())
# Never text of a page.
_DROPPED = set("""audio button canvas datalist head iframe input label legend map noscript object option script select style
    svg template textarea title video""".split())
# Parts of a page other than its article.
_OTHER_TAGS = set("aside dialog footer form menu nav".split())
_OTHER_ROLES = set("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split())
# A class name or id tells such a part if it consists of these words, ...
_OTHER_NAMES = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies reply respond
    share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
# ... with or without these.
_LAYOUT_NAMES = set("""area articles bar block bottom box container form global group holder inner item items left links list
    main module outer page panel post posts right row section site slot story thread top unit wrap wrapper""".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# An element of the first kind ends when one of the second starts.
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}, "p": _BLOCKS}
_SCOPES = set("article body div html main section table td th ul ol".split())
_DEEPEST = 500
_LEVELS = 6  # elements around a paragraph that get points
_MARKED = 0.05  # part of the points that a paragraph in a marked part gets
_SENTENCE = 25  # characters; shorter paragraphs count little
_MENU_LINK = 20  # characters; links of a menu are shorter on average


def _names_other(names: str) -> bool:
    """Whether a class or id says that the element isn't part of the article."""
    for name in names.split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if not parts.isdisjoint(_OTHER_NAMES) and parts <= _OTHER_NAMES | _LAYOUT_NAMES:
            return True
    return False


class Element:
    __slots__ = ("tag", "names", "parent", "depth", "block", "gone", "other", "others", "points", "chars", "linked",
                 "links", "paragraphs", "kept", "header")

    def __init__(self, tag: str, parent: Element | None, names: str = "", gone: bool = False, other: bool = False):
        self.tag, self.names, self.parent = tag, names, parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if tag in _BLOCKS else parent.block
        self.gone = gone or bool(parent and parent.gone)  # without any text
        self.other = other
        self.others = (parent.others if parent else 0) + other  # marked parts that it is in
        self.points, self.chars, self.linked, self.links, self.paragraphs = 0.0, 0, 0, 0, 0
        self.kept = False
        self.header = self if tag == "header" else parent.header if parent else None

    def around(self):
        """The element and all that hold it, from the inside out."""
        while self is not None:
            yield self
            self = self.parent

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_share())


class Page(HTMLParser):
    """A page's elements, each after the one around it, and its blocks of text with the element they belong to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.here = Element("html", None)
        self.elements = [self.here]
        self.blocks: list[tuple[Element, str]] = []
        self.open = Counter()  # elements by tag
        self.text: list[str] = []
        self.linked = self.links = 0  # characters and number of links in the current block
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            block = self.here.block
            self.blocks.append((block, text))
            block.chars += len(text)
            block.linked += min(self.linked, len(text))
            block.links += self.links
        self.text, self.linked, self.links = [], 0, 0

    def leave(self, element: Element) -> None:
        """Close an element and all that is open inside it."""
        while True:
            closing = self.here
            if closing.tag in _BLOCKS:
                self.end_block()
            self.open[closing.tag] -= 1
            self.here = closing.parent
            if closing is element:
                break

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag == "hr":
                self.end_block()
            self.text.append(" " if tag == "br" else "")
            return
        if tag in ("html", "body") and self.open[tag]:
            return
        for element in self.here.around():
            if tag in _ENDS_BEFORE.get(element.tag, ()):
                self.leave(element)
                break
            if element.tag in _SCOPES:
                break
        if self.here.depth >= _DEEPEST:
            self.leave(self.here)
        if tag in _BLOCKS:
            self.end_block()
        attrs = {name: value or "" for name, value in attrs}
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        whole = tag in ("html", "body", "article", "main")
        gone = tag in _DROPPED or (not whole and (
            "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(_HIDDEN.search(attrs.get("style", "")))))
        other = tag in _BLOCKS and not whole and (
            tag in _OTHER_TAGS or attrs.get("role") in _OTHER_ROLES or _names_other(names)
            or (tag == "header" and not (self.open["article"] or self.open["main"])))
        other = other or (tag == "article" and _names_other(names))  # readers' comments are often articles too
        self.here = Element(tag, self.here, names, gone, other)
        self.elements.append(self.here)
        self.open[tag] += 1
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        for element in self.here.around():
            if element.tag == tag:
                self.leave(element)
                return
            if element.tag in _SCOPES and tag not in _BLOCKS:
                return

    def handle_data(self, data):
        if not self.here.gone:
            self.text.append(data)
            if self.open["a"]:
                self.linked += len(data)


def _give_points(page: Page) -> None:
    """Pass every paragraph's points to the elements around it, and all counts to those further out."""
    for block, text in page.blocks:
        if block.tag in _HEADINGS:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * _MARKED ** min(block.others, 20)
        points *= 1 if len(text) >= _SENTENCE else 0.1
        holder = block if block.tag in _BOXES or not block.parent else block.parent
        for level, element in zip(range(_LEVELS), holder.around()):
            element.points += points / (1, 2, 6, 9, 12, 15)[level]
        if block.link_share() < 0.5:
            block.paragraphs += len(text) * _MARKED ** min(block.others, 20)
    for element in reversed(page.elements[1:]):
        for count in ("chars", "linked", "links", "paragraphs"):
            setattr(element.parent, count, getattr(element.parent, count) + getattr(element, count))


def _article(page: Page, best: Element) -> Element:
    """The element that holds the whole article around its best part."""
    for tag in ("article", "main"):
        for element in best.around():
            if element.tag == tag:
                return element
    # Other sections of the article lie beside the best one, in an element with clearly more text.
    for element in best.around():
        if element.tag not in ("body", "html") and element.paragraphs > 1.1 * best.paragraphs:
            best = element
    return best


def _belongs(element: Element, article: Element) -> bool:
    """Whether an element beside the article is one of its sections or paragraphs."""
    if element.other or element.link_share() > 0.5:
        return False
    if element.tag not in _BOXES:
        return element.tag in _HEADINGS or element.chars >= _SENTENCE
    alike = (element.tag, element.names) == (article.tag, article.names) and bool(element.names.strip())
    return alike or element.score() >= 0.2 * article.score()


def _has_heading(page: Page) -> set[int]:
    """Boxes that start with a heading of their own, by identity."""
    first = {}
    for block, _ in page.blocks:
        if block.parent:
            first.setdefault(id(block.parent), block.tag in _HEADINGS)
    return {box for box, heading in first.items() if heading}


def _menus(page: Page) -> set[int]:
    """Lists and boxes of short links that come before all paragraphs, by identity; later ones may be an article's sources."""
    menus = set()
    for block, _ in page.blocks:
        holder = block.parent if block.tag in ("li", "td", "dd", "p") else block
        if holder.link_share() > 0.8:
            if holder.links > 1 and holder.linked < _MENU_LINK * holder.links:
                menus.add(id(holder))
        elif block.tag not in _HEADINGS and not block.others:
            break
    return menus


def main_text(html: str) -> str:
    """The page's article: its blocks in page order, with an empty line between them."""
    page = Page(html)
    if not page.blocks:
        return ""
    _give_points(page)
    best = max(page.elements, key=Element.score)
    if not best.points:  # nothing but headings
        best = page.blocks[0][0]
    article = _article(page, best)
    holders, headed, menus = set(map(id, best.around())), _has_heading(page), _menus(page)
    beside = article.tag not in ("article", "main", "body", "html")
    for element in page.elements:
        outer = element.parent
        if element is article:
            element.kept = True
        elif outer and outer.kept:
            element.kept = id(element) in holders or not (element.other or id(element) in menus)
        elif beside and outer is article.parent:
            element.kept = _belongs(element, article) or (id(element) in headed and not element.other
                                                          and element.link_share() <= 0.5)
    return "\n\n".join(text for block, text in page.blocks if block.kept and (
        block.tag in _HEADINGS or not block.header or id(block.header) in holders))


def _extracted(column: pa.Array) -> pa.Array:
    return pa.array([main_text(html.decode(errors="replace")) for html in texts(column)], pa.string())


def extract_text(html: Column) -> Column:
    """The main text of each page; empty for a null or empty page and for one without an article."""
    return F.arrow_udf(_extracted, "string")(html)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every stored page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
