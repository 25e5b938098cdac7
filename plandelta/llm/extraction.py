"""Main text of web pages by scoring the tree of blocks.

Paragraphs give points for their length and commas to the containers around them, a
container loses points for text that is links. The article or main element around the
best container is kept whole, with the siblings that are not mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike
strong sub sup time tt u var wbr""".split())
#: Elements that never hold article text.
DROPPED = frozenset("""script style noscript template head title nav header footer aside button select textarea iframe object svg canvas
audio video menu dialog""".split())
#: Roles and words in class names and ids that mark page furniture and reader comments.
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
FURNITURE = re.compile(r"""(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|
navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)
(?:$|[\s_-])""", re.I | re.X)
#: Remarks and adverts: furniture that can be longer than the article beside it.
REMARKS = re.compile(r"comment|disqus|respond|cookie|consent|popup|modal|newsletter|(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)
CLOSES_P = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol
p pre section table ul""".split())
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
SCORED = frozenset("p pre td blockquote li dd".split())
CONTENT_TAGS = {"article": 30, "main": 25, "section": 5, "div": 5, "body": 0}
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "items", "score", "chars", "linked", "hidden", "plain", "titled")

    def __init__(self, tag: str, parent: Node | None, hidden: bool = False):
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.items: list[Node | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0
        self.plain, self.titled = 0, tag in ("h1", "main")  # characters outside links; whether a page title or main element is inside


class PageTree(HTMLParser):
    """Builds the tree of visible elements; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root", None)
        self.doubtful: list[tuple[Node, bool]] = []  # forms and elements named like furniture, and whether they may be remarks

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("html", "body") and self.at is not self.root:
            return
        if tag in CLOSES_P:
            self._close("p", stop=CLOSES_P - {"p"})
        if tag in CLOSED_BY_SAME:
            self._close(tag, stop=CLOSED_BY_SAME[tag])
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.items.append(Node(tag, self.at))
            return
        named = dict(attrs)
        words = f"{named.get('class') or ''} {named.get('id') or ''}"
        own = tag not in ("html", "body", "article", "main")
        role = (named.get("role") or "").lower()
        hidden = own and (role in ROLES - {"form"} or "hidden" in named or named.get("aria-hidden") == "true")
        node = Node(tag, self.at, self.at.hidden or tag in DROPPED or hidden)
        if own and not node.hidden and (tag == "form" or role == "form" or FURNITURE.search(words)):
            self.doubtful.append((node, bool(REMARKS.search(words))))
        self.at.items.append(node)
        self.at = node

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, stop=frozenset())

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.at.items.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` marks of office and mail programs, as browsers do, up to the next ``>`` or the end."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def hide_furniture(self) -> None:
        """Hide forms and elements named like furniture, but not a wrapper that holds most of the page's text."""
        for remarks in (True, False):  # remarks can be longer than the article, so they are kept only around a page title, and do not count after that
            group = [node for node, kind in self.doubtful if kind == remarks]
            nodes = _order(self.root) if group else []
            for node in nodes:
                node.plain = 0
            for node in reversed(nodes):
                node.plain = 0 if node.tag == "a" else node.plain + sum(len(x.strip()) for x in node.items if isinstance(x, str))
                if node.parent:
                    node.parent.plain += node.plain
                    node.parent.titled |= node.titled
            for node in group:
                node.hidden = not (node.plain > 0.5 * self.root.plain and (node.titled or not remarks))

    def _close(self, tag: str, stop) -> None:
        node = self.at
        while node is not self.root and node.tag != tag and node.tag not in stop:
            node = node.parent
        if node is not self.root and node.tag == tag:
            self.at = node.parent


def _order(root: Node) -> list[Node]:
    """All visible nodes, parents first."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.hidden:
            out.append(node)
            todo += [x for x in reversed(node.items) if isinstance(x, Node)]
    return out


def _score(nodes: list[Node]) -> None:
    commas: dict[int, int] = {}
    for node in reversed(nodes):
        own = [x for x in node.items if isinstance(x, str)]
        node.chars += sum(len(x.strip()) for x in own)
        commas[id(node)] = commas.get(id(node), 0) + sum(x.count(",") + x.count("，") + x.count("、") for x in own)
        if node.tag == "a":
            node.linked = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            if node.tag in INLINE or node.tag not in SCORED:
                commas[id(node.parent)] = commas.get(id(node.parent), 0) + (commas[id(node)] if node.tag in INLINE else 0)
    for node in nodes:
        if node.tag in SCORED and node.chars:
            points = (1 + commas[id(node)] + min(node.chars / 100, 3)) * (1 - node.linked / node.chars)
            above, share = node.parent, 1.0
            while above is not None and share > 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    for node in nodes:
        node.score = (node.score + CONTENT_TAGS.get(node.tag, 0) * (node.chars > 0)) * (1 - node.linked / node.chars if node.chars else 0)


def _blocks(top: Node) -> list[str]:
    """Text of each block below a node, white space made single, in page order."""
    blocks, line, todo = [], [], [top]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None or item.tag not in INLINE:
            blocks.append("".join(line))
            line = []
            if item is not None:
                todo += [None, *reversed(item.items)] if not item.hidden else []
        elif not item.hidden:
            todo += reversed(item.items)
    blocks.append("".join(line))
    return [b for b in (SPACE.sub(" ", x).strip() for x in blocks) if b]


def main_text(html: str | None) -> str:
    """Article text of a page, blocks joined by one space; empty if there is none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    tree.hide_furniture()
    nodes = _order(tree.root)
    _score(nodes)
    holders = [n for n in nodes if n.tag not in INLINE and n.tag not in SCORED and n.chars and n.tag not in ("html", "root")]
    if not holders:
        return " ".join(_blocks(tree.root))
    best = max(holders, key=lambda n: n.score)
    if best.parent is None or best.score <= 0:
        return " ".join(_blocks(best)) if best.score > 0 else ""
    above = best
    while above is not None:
        if above.tag in ("article", "main"):
            best = above
        above = above.parent
    beside = best.parent.items
    prose = any(isinstance(x, str) and x.strip() for x in beside)  # text without an element of its own, whose links belong to it
    for n in beside:
        if isinstance(n, Node) and n is not best and n.linked and n.linked >= 0.25 * n.chars and not (prose and n.tag in INLINE):
            n.hidden = True
    return " ".join(_blocks(best.parent))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text``: the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. A null or empty page has an empty text. Other columns pass through; an older column ``text`` is
    replaced.
    """
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)

    return pages.withColumn("text", of(F.coalesce(F.col(html_col), F.lit(""))))


def extract_pages_job(spark, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
