"""Extracting the main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. A block is judged by
its own number of words and share of linked words, by those of the blocks before
and after it, by whether it stands between long ones, and by whether the element
around it is named as content or as surroundings. A decision tree over these
figures, trained on a small table of labelled blocks, says which belong to the
article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.labelled_pages import PAGES
from clickfunnel.llm.tables import computed
from clickfunnel.sources.tables import read_table

#: Elements whose text is never shown as running text. All need an end tag; ``head`` and ``option``, which do not, have no
#: text besides that of such elements or stand in them.
UNSEEN = frozenset("script style noscript template title svg math iframe object select datalist textarea button".split())
#: Elements that stay within a line; every other tag begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr input".split()
)
#: Elements that can hold blocks, and what they or their class and id say about them.
HOLDERS = frozenset("div section article main nav aside footer header form ul ol table tr td th dl figure details dialog body".split())
CONTENT = frozenset({"article", "main"})
SURROUNDINGS = frozenset({"nav", "aside", "footer", "form", "dialog", "menu"})
#: Elements that hold no main text, even in an ``article`` or ``main`` of their own.
ASIDES = frozenset({"nav", "aside", "footer"})


def names(words: str) -> re.Pattern:
    """Matches whole names made of one of ``words`` and common additions: ``site-footer``, but not ``page-with-footer``."""
    before = "site|page|main|global|top|bottom|left|right|primary|secondary|post|article|entry|blog|user|reader|social|cookies?|email"
    after = r"body|text|content|area|bar|box|block|list|item|links?|section|wrap|wrapper|container|inner|slot|unit|form|\d"
    return re.compile(rf"(?<!\S)(({before})[-_]?)*({words})([-_]?({after}))*(?!\S)", re.I)


CONTENT_NAMES = names("article|content|main|post|entry|story")
ASIDE_NAMES = names("sidebar|aside|widget|comments?|replies|discussion|related|recommended")
SURROUNDING_NAMES = names(
    r"ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|alert|nav\w*|menu|breadcrumbs?|footer|header|masthead"
    "|share|social|newsletter|subscribe|login|popup|modal"
)


class Blocks(HTMLParser):
    """Collects ``(text, words, linked words, place)`` per block.

    ``place`` is 1 within content, -1 within surroundings, 0 if nothing says so;
    the innermost element that tells decides. Comments and asides hold no content.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.holders: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.unseen, self.links, self.linked = "", 0, 0

    def place(self) -> int:
        return self.holders[-1][1] if self.holders else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, text.count(" ") + 1, self.linked, self.place()))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            self.links = 0
            if tag in HOLDERS:
                self.holders.append((tag, *self.told(tag, attributes)))

    def told(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
        """The place of an element, by its tag, else its class, id and role, else as around it; and whether it is in an aside."""
        around, aside = self.place(), bool(self.holders) and self.holders[-1][2]
        named = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role")) if tag != "body" else ""
        if aside or tag in ASIDES or ASIDE_NAMES.search(named):
            return -1, True
        if tag in CONTENT:
            return 1, False
        if tag in SURROUNDINGS or tag == "header" and around < 1 or SURROUNDING_NAMES.search(named):
            return -1, False
        return (1 if around == 0 and CONTENT_NAMES.search(named) else around), False

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen or tag == "body":
                self.unseen = ""
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.end_block()
            if any(holder[0] == tag for holder in self.holders):
                while self.holders.pop()[0] != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def blocks(html: str) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page, in page order."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def figures(found: list[tuple[str, int, int, int]]) -> list[tuple[float, ...]]:
    """Per block: words and share of linked words of it, the previous and the next block; most unlinked words of any before and after; place."""
    own = [(float(words), linked / words) for _, words, linked, _ in found]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    unlinked = [float(words - linked) for _, words, linked, _ in found]
    before = list(accumulate(unlinked, max, initial=0.0))
    after = list(accumulate(reversed(unlinked), max, initial=0.0))[::-1]
    return [(*around[i + 1], *around[i], *around[i + 2], before[i], after[i + 1], float(found[i][3])) for i in range(len(found))]


def train(spark: SparkSession) -> list[tuple[int, float, int, int]]:
    """A decision tree that tells content from the rest, as a list of ``(figure, limit, node up to it, node above it)``.

    A leaf has figure -1 and, as its limit, whether blocks that end there are content.
    Any labelled block could also stand in an element named as content, or as
    surroundings, and would belong there; the tree learns from these cases too.
    """
    rows = []
    for html, content in PAGES:
        found = blocks(html)
        rows += [(list(x), float(block[0] in content)) for block, x in zip(found, figures(found))]
        rows += [([*x[:-1], place], float(place > 0)) for x in figures(found) for place in (1.0, -1.0)]
    table = spark.createDataFrame(rows, "figures array<double>, label double")
    tree = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=2, seed=1)
    model = tree.setFeaturesCol("figures").fit(table.withColumn("figures", array_to_vector("figures")))
    nodes: list[tuple[int, float, int, int]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append((-1, node.prediction(), 0, 0))
        if node.subtreeDepth():
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
        return at

    add(model._call_java("rootNode"))
    return nodes


def is_content(nodes: list[tuple[int, float, int, int]], row: tuple[float, ...]) -> bool:
    figure, limit, low, high = nodes[0]
    while figure >= 0:
        figure, limit, low, high = nodes[low if row[figure] <= limit else high]
    return bool(limit)


def main_text(html: str | None, nodes: list[tuple[int, float, int, int]]) -> str:
    """The content blocks of a page, one per line; empty if there are none or ``html`` is null."""
    found = blocks(html or "")
    return "\n".join(block[0] for block, row in zip(found, figures(found)) if is_content(nodes, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with their main ``text`` in place of ``html`` and of any column of that name."""
    nodes = train(pages.sparkSession)
    packed = pages.select(F.struct("*").alias("page"))
    found = computed(packed, "page.html", lambda: lambda html: (main_text(html, nodes),), "text string")
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name.lower() not in ("html", "text")]
    return found.select(*kept, "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its address, main text and the text's length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
