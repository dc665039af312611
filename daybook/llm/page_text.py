"""Extract the main text of HTML pages.

A page is read as a flat row of text blocks, cut where block-level elements
begin and end. A decision tree tells the blocks of the article from menus, notices,
adverts and the like, by the number of words and the link density of a block and
of the blocks beside it, and by the elements it stands in. The tree is learned
from the small table of labelled blocks below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.tables import table
from daybook.llm.words import chunks

# Elements whose content is never text of the page. Without an end tag, those of the first group last to the end of the page.
_RAW = {"title", "script", "style", "noscript", "template", "iframe", "textarea"}
_DRAWN = {"svg", "math"}
_SILENT = _RAW | _DRAWN | {"object", "select", "button", "canvas"}
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in _SILENT}

# Elements that stay inside a block.
_INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta
    q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr link""".split()
)
_EMPTY = {"br", "img", "input", "meta", "link", "wbr", "hr", "source", "track", "area", "base", "col", "embed", "param"}

# Elements that hold what surrounds an article, and words that mark others as such in their class, id or role.
_AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
_MARKS = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|copyright|disqus|
    footer|legal|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|recommended|related|
    replies|respond|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])""",
    re.I | re.X,
)
# Beside marks, the other parts that an id may have. Ids such as "share-price" are made from the words of a title.
_LAYOUT = re.compile(
    r"""(?:area|bar|block|bottom|box|buttons?|container|content|form|header|inner|left|links|list|main|outer|page|post|primary|
    right|secondary|section|site|top|wrap|wrapper|\d+|[^a-z])*""",
    re.I | re.X,
)
_NOTICE = re.compile(r"(?:©|\(c\)|copyright\b)\W*(?:\(c\)\W*)?\d{4}\b|.*\ball rights reserved\b", re.I)
NOTICE = 30
"""Words of a copyright notice, at most; longer blocks only speak of one."""
_REPLIES = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])", re.I)
PARAGRAPH = 20
"""Words without a link that make a block a paragraph for sure."""

_PARTS = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+)>
    |<[a-z/!?][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.I | re.S | re.X,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_TITLES = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Block:
    """A run of text without block-level elements in it.

    ``around`` marks what stands in elements around an article, and copyright notices.
    """

    text: str
    words: int
    linked: int
    around: bool
    article: bool

    @property
    def unlinked(self) -> int:
        return max(0, self.words - self.linked)


@dataclass(eq=False)
class Element:
    """An element that may hold blocks, with the number of its words that are not links."""

    name: str
    around: bool
    article: bool
    replies: bool
    outer: list[Element]
    words: int = 0


def marks_of(name: str, attributes: str) -> str:
    """The names that an element goes by, as far as they can tell what it holds.

    The id of a title, or one made from its words, is there to be linked to and says nothing.
    """
    found = []
    for kind, value in _NAMED.findall(attributes):
        if kind.lower() != "id" or (name not in _TITLES and _LAYOUT.fullmatch(_MARKS.sub("", value))):
            found.append(value)
    return " ".join(found)


def unmark_wrappers(special: list[Element], words: int, unmarked: int) -> None:
    """Take the mark off elements that hold the article or most of the page's text.

    Many pages stand in a form as a whole, or in an element that is named after the sidebar beside
    the text. Replies that follow a text keep their mark, however long they are. ``special`` has the marked and
    the article elements; ``words`` and ``unmarked`` count words that are not links, on the page and outside of marks.
    """
    articles = [e for e in special if e.article and e.words]
    for name, least in (("main", 0), ("article", unmarked)):
        largest = max((e for e in articles if e.name == name), key=lambda e: e.words, default=None)
        if largest and largest.words > least:
            for e in largest.outer:
                e.around = e.around and e.replies and name != "main"
    clear = any(not any(x.around for x in e.outer) for e in articles)
    for e in special:
        within = next((x for x in reversed(e.outer) if x.article), None)
        if not e.replies and (within or not clear) and 2 * e.words > (within.words if within else words):
            e.around = False


def parts_of(page: str) -> Iterator[re.Match[str]]:
    """The tags and texts of a page without silent elements."""
    at: int | None = 0
    unclosed: set[str] = set()
    while at is not None:
        start, at = at, None
        for part in _PARTS.finditer(page, start):
            name = (part["name"] or "").lower()
            if name not in _SILENT or part["close"]:
                yield part
            elif name not in unclosed and not (name in _DRAWN and part["attributes"].endswith("/")):
                end = _ENDS[name].search(page, part.end())
                if end:
                    at = end.end()
                    break
                if name in _RAW:
                    return
                unclosed.add(name)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; blocks without a word are left out."""
    found: list[Block] = []
    places: list[list[Element]] = []
    special: list[Element] = []
    open_now: list[Element] = []
    paragraphs = False
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def end_block() -> None:
        nonlocal paragraphs
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            inside = [x for x in open_now if x.around or x.article]
            links = len(html.unescape("".join(linked)).split())
            found.append(Block(text, text.count(" ") + 1, links, False, any(x.article for x in inside)))
            places.append(inside)
            for x in inside:
                x.words += found[-1].unlinked
            paragraphs = paragraphs or found[-1].unlinked >= PARAGRAPH
        pieces.clear()
        linked.clear()

    for part in parts_of(page):
        text = part["text"]
        if text is not None:
            pieces.append(text)
            if in_link:
                linked.append(text)
            continue
        if part["name"] is None:
            continue
        name = part["name"].lower()
        if name in _INLINE:
            if name == "a":
                in_link = not part["close"]
                linked.append(" ")
            elif name == "br":
                pieces.append(" ")
            continue
        end_block()
        if part["close"]:
            for depth in range(len(open_now) - 1, -1, -1):
                if open_now[depth].name == name:
                    del open_now[depth:]
                    break
        elif name not in _EMPTY and name != "p":
            article = name in ("article", "main")
            marks = marks_of(name, part["attributes"])
            # A header belongs to the page unless it opens the article.
            around = name in _AROUND or (name == "header" and not any(x.article for x in open_now))
            around = around or (name not in ("html", "head", "body", "article", "main") and bool(_MARKS.search(marks)))
            outer = [x for x in open_now if x.around or x.article] if around or article else []
            open_now.append(Element(name, around, article, paragraphs and bool(_REPLIES.search(marks)), outer))
            if around or article:
                special.append(open_now[-1])
    end_block()
    unmarked = sum(b.unlinked for b, inside in zip(found, places, strict=True) if not any(x.around for x in inside))
    unmark_wrappers(special, sum(b.unlinked for b in found), unmarked)
    for block, inside in zip(found, places, strict=True):
        notice = block.words <= NOTICE and bool(_NOTICE.match(block.text))
        block.around = notice or any(x.around for x in inside)
    return found


# Labelled pages: for each block its words, how many of them are links, whether it stands
# in elements around an article, whether inside an article element, and whether it is main text.
LABELLED = [
    [(1, 1, 1, 0, 0), (2, 2, 1, 0, 0), (1, 1, 1, 0, 0), (9, 0, 0, 1, 1), (60, 0, 0, 1, 1), (1, 0, 0, 1, 1), (12, 0, 1, 0, 0)],
    [(8, 0, 1, 0, 0), (6, 0, 0, 1, 1), (35, 2, 0, 1, 1), (3, 0, 0, 1, 1), (120, 5, 0, 1, 1), (40, 0, 1, 1, 0), (25, 0, 1, 1, 0)],
    [(2, 2, 0, 0, 0), (3, 3, 0, 0, 0), (1, 1, 0, 0, 0), (7, 0, 0, 0, 1), (48, 1, 0, 0, 1), (75, 0, 0, 0, 1), (5, 5, 0, 0, 0)],
    [(4, 4, 0, 0, 0), (2, 2, 0, 0, 0), (30, 0, 0, 0, 1), (22, 2, 0, 0, 1), (6, 0, 0, 0, 1), (44, 0, 0, 0, 1), (4, 2, 0, 0, 0), (3, 3, 0, 0, 0)],
    [(3, 0, 0, 0, 0), (2, 2, 0, 0, 0), (2, 2, 0, 0, 0), (90, 3, 0, 0, 1), (4, 0, 0, 0, 1), (64, 0, 0, 0, 1), (2, 1, 0, 0, 0), (5, 0, 0, 0, 0)],
    [(5, 0, 0, 1, 1), (1, 0, 0, 1, 1), (2, 0, 0, 1, 1), (14, 0, 0, 1, 1), (4, 4, 0, 1, 1), (33, 12, 0, 1, 1), (16, 0, 1, 0, 0)],
    [(70, 0, 1, 0, 0), (55, 4, 1, 0, 0), (10, 0, 0, 0, 1), (38, 0, 0, 0, 1), (18, 0, 0, 0, 1), (80, 0, 1, 0, 0)],
    [(2, 2, 0, 0, 0), (1, 0, 0, 0, 0), (2, 2, 0, 0, 0), (6, 6, 0, 0, 0), (3, 0, 0, 0, 0), (2, 2, 0, 0, 0)],
    [(12, 0, 0, 1, 1), (7, 7, 1, 1, 0), (3, 3, 1, 1, 0), (50, 0, 0, 1, 1), (9, 9, 1, 1, 0), (28, 0, 0, 1, 1)],
    [(2, 2, 0, 0, 0), (1, 1, 0, 0, 0), (6, 0, 0, 0, 1), (41, 0, 0, 0, 1), (12, 0, 0, 0, 1), (1, 0, 0, 0, 1), (25, 0, 0, 0, 1), (2, 0, 0, 0, 1), (9, 0, 0, 0, 1)],
    [(2, 0, 0, 0, 1), (15, 0, 0, 0, 1), (1, 0, 0, 0, 1), (8, 0, 0, 0, 1), (2, 0, 0, 0, 1), (30, 2, 0, 0, 1), (4, 0, 0, 0, 1)],
    [(3, 3, 0, 0, 0), (1, 1, 0, 0, 0), (5, 0, 0, 0, 1), (20, 0, 0, 0, 1), (2, 0, 0, 0, 1), (11, 0, 0, 0, 1), (2, 2, 0, 0, 0), (1, 1, 0, 0, 0)],
    [(20, 0, 0, 0, 1)],
    [(6, 0, 0, 0, 1)],
    [(1, 1, 0, 0, 0), (2, 2, 0, 0, 0), (14, 0, 0, 0, 1), (1, 1, 0, 0, 0)],
    [(2, 2, 0, 0, 0), (31, 0, 0, 0, 1), (5, 0, 0, 0, 1)],
    [(1, 1, 0, 0, 0), (17, 0, 0, 0, 1), (5, 0, 0, 0, 1), (3, 3, 0, 0, 0)],
    [(2, 2, 0, 0, 0), (8, 0, 0, 0, 1), (2, 0, 0, 0, 1), (2, 2, 0, 0, 0), (1, 1, 0, 0, 0)],
    [(14, 0, 0, 0, 1), (1, 0, 0, 0, 1), (3, 0, 0, 0, 1), (1, 1, 0, 0, 0)],
]


def features(words: np.ndarray, linked: np.ndarray, around: np.ndarray, article: np.ndarray) -> np.ndarray:
    """Words and link density of each block and its two neighbours, and where it stands."""
    density = np.minimum(1.0, linked / np.maximum(words, 1))
    beside = [np.concatenate([[0.0], x[:-1]]) for x in (words, density)]
    beside += [np.concatenate([x[1:], [0.0]]) for x in (words, density)]
    return np.column_stack([words, density, *beside, around, article]).astype(float)


Tree = tuple[int, float, "Tree", "Tree"] | bool


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    if not depth or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = (len(y) * y.mean() * (1 - y.mean()), -1, 0.0)
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, k] < cut], y[x[:, k] >= cut]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            if impurity < best[0] - 1e-9:
                best = (impurity, k, cut)
    _, k, cut = best
    if k < 0:
        return bool(y.mean() >= 0.5)
    low = x[:, k] < cut
    return k, float(cut), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def is_main(tree: Tree, row: list[float]) -> bool:
    """The tree's verdict on one block."""
    while not isinstance(tree, bool):
        k, cut, low, high = tree
        tree = low if row[k] < cut else high
    return tree


def trained() -> Tree:
    """The tree that the labelled table teaches."""
    pages = [np.array(page) for page in LABELLED]
    x = np.vstack([features(*page.T[:4]) for page in pages])
    return grow(x, np.concatenate([page[:, 4] for page in pages]).astype(bool))


def main_text(page: str | None, tree: Tree) -> str:
    """The main text of one page: its blocks joined by an empty line."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    rows = features(*np.array([(b.words, b.linked, b.around, b.article) for b in blocks], float).T).tolist()
    return "\n\n".join(b.text for b, row in zip(blocks, rows, strict=True) if is_main(tree, row))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty page,
    or one without main text, has an empty text. Repeated rows stay. An empty table
    gives an empty result.
    """
    tree = trained()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = [main_text(page, tree) for page in part.column("html").to_pylist()]
            kept = part.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))
            yield kept.append_column("n_chars", pa.array(map(len, texts), pa.int64()))

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(task, f"{kinds}, text string, n_chars long")


def extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(table(spark, folder, "pages"))
