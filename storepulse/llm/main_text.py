"""The main text of web pages, without menus, adverts, notices, forms and comments.

A page is cut into flat text blocks at its block-level tags. A small decision
tree, trained on a table of labelled blocks, tells article text from the rest by
the words and links of a block and its neighbours, and by what the elements
around it are called.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import with_computed

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    re.DOTALL,
)
#: Elements whose content is never text to read.
SKIPPED = frozenset("script style noscript template svg iframe object head title select textarea button annotation annotation-xml".split())
#: Their content is not markup, so it ends only at their own end tag.
RAW = frozenset("script style textarea title iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img"
    # Formulas stand inside sentences.
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
#: Elements that hold a page's furniture, and words in class, id or role that mark it.
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
_FURNITURE_WORD = (
    r"(?:nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|aside|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|social|share|sharing|related|recommended|comments?|disqus|replies|reply|login|signup|search|pagination|pager|toolbar|masthead|site-?header|page-?header|copyright|legal|complementary|contentinfo)"
)
#: Words that may stand before and after those: where the part is, whose it is, and what of it an element holds.
_BEFORE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|header|footer|inline|sticky|mobile|desktop|article|post|entry|blog|user|reader|guest)"
_AFTER = (
    r"(?:bars?|box|boxes|list|links?|section|area|block|widget|form|posts?|articles?|container|wrapper|wrap|inner|outer|slot|unit|zone|label|message|msg|text|title|body|content|"
    r"header|items?|entry|author|meta|thread|overlay|dialog|panel|buttons?|\d+)"
)
#: Whole names only: "has-sidebar" tells of a layout, "site-footer" and "cookie-notice" name the part itself.
FURNITURE_NAMES = re.compile(
    rf"(?<!\S)(?:{_BEFORE}[_-]+)*{_FURNITURE_WORD}(?:[_-]+(?:{_FURNITURE_WORD}|{_AFTER}))*(?!\S)",
    re.IGNORECASE,
)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
ARTICLE_TAGS = frozenset(("article", "main"))
SPACES = re.compile(r"\s+")


@dataclass
class Block:
    """A run of text between block-level tags. White space inside it is single."""

    text: str
    words: int
    link_density: float  # share of words inside links
    furniture: bool  # inside an element that is named like a part of the page's frame
    article: bool  # inside an article or main element
    heading: bool


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page, in order. Unclosed and stray tags are tolerated."""
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, bool]] = []  # tag, furniture (1 by its name only, 2 for certain), article
    parts: list[str] = []
    linked, in_link, heading, at, had_article = 0, False, False, 0, False

    def end_block() -> None:
        nonlocal linked
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            n = text.count(" ") + 1
            _, furniture, article = open_tags[-1] if open_tags else ("", 0, False)
            blocks.append(Block(text, n, min(1.0, linked / n), furniture > 0, article, heading))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not match["close"]
        if tag in INLINE:
            continue
        end_block()
        if match["close"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            heading = False
            continue
        if tag in SKIPPED and not match["attributes"].endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            if end or tag in RAW:
                at = end.end() if end else len(page)
                continue
        if tag in VOID:
            continue
        if tag == "p" and open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        _, furniture, article = open_tags[-1] if open_tags else ("", 0, False)
        names = " ".join("".join(n) for n in NAMED.findall(match["attributes"]))
        header = not article and (tag == "header" or names.lower() == "header")
        if tag in ARTICLE_TAGS:
            # A name around the page's article is that of a layout; later articles in such places are comments or teasers.
            if furniture == 1 and (tag == "main" or not had_article):
                furniture = 0
            had_article = True
        elif tag not in ("body", "html"):
            certain = tag in FURNITURE_TAGS or header or bool(HIDDEN.search(match["attributes"]))
            furniture = max(furniture, 2 if certain else int(bool(FURNITURE_NAMES.search(names))))
        open_tags.append((tag, furniture, article or tag in ARTICLE_TAGS))
        heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    add(page[at:])
    end_block()
    return blocks


FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "furniture", "article", "heading", "page_has_article")


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, of link runs and ``FEATURES``; beyond the page's ends stand empty blocks."""
    if not blocks:
        return np.zeros((0, len(FEATURES) + 1))
    words = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.link_density for b in blocks), 0], float)
    marks = np.array([(b.furniture, b.article, b.heading, False) for b in blocks], float)
    marks[:, 3] = marks[:, 1].any()
    return with_link_runs(np.column_stack([words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:], marks]))


def with_link_runs(rows: np.ndarray) -> np.ndarray:
    """``rows`` of ``FEATURES`` with one more: how far a block and one of its neighbours both consist of links."""
    own, before, after = (rows[:, FEATURES.index(name)] for name in ("link_density", "links_before", "links_after"))
    return np.column_stack([np.minimum(own, np.maximum(before, after)), rows])


#: Labelled blocks: FEATURES in order, then 1 for article text. Written by hand after common page layouts.
LABELLED_BLOCKS = (
    # words, links, before, links, after, links, furniture, article, heading, page has article, main text
    (60, 0.0, 8, 0.0, 45, 0.0, 0, 1, 0, 1, 1), (3, 0.0, 60, 0.0, 50, 0.0, 0, 1, 0, 1, 1), (1, 0.0, 1, 1.0, 30, 0.0, 0, 1, 0, 1, 1),
    (8, 0.0, 1, 1.0, 60, 0.0, 0, 1, 1, 1, 1), (12, 0.5, 40, 0.0, 25, 0.0, 0, 1, 0, 1, 1), (2, 0.0, 4, 0.0, 3, 0.0, 0, 1, 0, 1, 1),
    (5, 0.0, 12, 0.0, 7, 0.0, 0, 1, 0, 1, 1), (90, 0.1, 3, 0.0, 2, 1.0, 0, 1, 0, 1, 1), (2, 1.0, 30, 0.0, 20, 0.0, 0, 1, 0, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 1, 0), (12, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0, 1, 0), (40, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0, 1, 0),
    (25, 0.0, 50, 0.0, 12, 0.0, 1, 1, 0, 1, 0), (4, 0.0, 60, 0.0, 30, 0.0, 1, 1, 0, 1, 0), (70, 0.0, 4, 0.0, 30, 0.0, 1, 1, 0, 1, 0),
    (3, 0.0, 2, 1.0, 9, 0.0, 0, 0, 0, 1, 0), (30, 0.0, 2, 0.0, 9, 0.0, 0, 0, 0, 1, 0), (6, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0, 1, 0),
    (2, 1.0, 2, 1.0, 10, 0.0, 0, 0, 0, 1, 0), (9, 0.0, 0, 0.0, 2, 1.0, 0, 0, 1, 1, 0), (80, 0.0, 70, 0.0, 5, 0.0, 0, 0, 0, 1, 0),
    (60, 0.0, 8, 0.0, 45, 0.0, 0, 0, 0, 0, 1), (25, 0.1, 40, 0.0, 30, 0.0, 0, 0, 0, 0, 1), (14, 0.0, 2, 1.0, 50, 0.0, 0, 0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1, 0, 1), (3, 0.0, 40, 0.0, 50, 0.0, 0, 0, 0, 0, 1), (4, 0.0, 45, 0.0, 20, 0.0, 0, 0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 0, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0, 0), (10, 0.9, 3, 1.0, 8, 0.9, 0, 0, 0, 0, 0),
    (20, 0.8, 12, 0.9, 15, 0.8, 0, 0, 0, 0, 0), (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0, 0), (2, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0, 0),
    (2, 1.0, 50, 0.0, 1, 1.0, 0, 0, 0, 0, 0), (30, 0.0, 40, 0.0, 6, 0.0, 1, 0, 0, 0, 0), (3, 0.0, 20, 0.0, 60, 0.0, 1, 0, 0, 0, 0),
    (20, 0.0, 60, 0.0, 2, 0.0, 1, 1, 0, 1, 0), (5, 1.0, 50, 0.0, 4, 1.0, 1, 1, 0, 1, 0), (45, 0.0, 6, 0.0, 8, 0.0, 1, 1, 0, 1, 0),
    (8, 0.0, 40, 0.0, 3, 0.0, 1, 1, 1, 1, 0), (35, 0.0, 8, 0.0, 40, 0.0, 1, 0, 0, 0, 0), (50, 0.0, 50, 0.0, 40, 0.0, 1, 0, 0, 0, 0),
    (6, 0.0, 30, 0.0, 35, 0.0, 1, 0, 1, 0, 0), (15, 0.0, 3, 1.0, 70, 0.0, 1, 0, 0, 0, 0), (25, 0.0, 10, 0.0, 80, 0.0, 0, 0, 0, 1, 0),
    (50, 0.0, 30, 0.0, 40, 0.0, 0, 0, 0, 1, 0), (7, 0.0, 4, 0.0, 60, 0.0, 0, 0, 1, 1, 0), (40, 0.0, 50, 0.0, 3, 0.0, 0, 0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 0, 0.0, 0, 0, 0, 0, 0), (2, 1.0, 40, 0.0, 0, 0.0, 0, 0, 0, 0, 0), (3, 0.8, 60, 0.0, 30, 0.0, 0, 0, 0, 0, 0),
    # Inside articles, runs of links are lists of other pages; a link between paragraphs belongs to the text.
    (6, 1.0, 7, 1.0, 5, 1.0, 0, 1, 0, 1, 0), (4, 1.0, 5, 1.0, 8, 1.0, 0, 1, 0, 1, 0), (9, 1.0, 3, 1.0, 4, 1.0, 0, 1, 0, 1, 0), (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0, 1, 0),
    (12, 1.0, 40, 0.0, 30, 0.1, 0, 1, 0, 1, 1), (5, 1.0, 25, 0.2, 60, 0.0, 0, 1, 0, 1, 1), (30, 0.3, 6, 1.0, 50, 0.0, 0, 1, 0, 1, 1), (15, 0.2, 5, 1.0, 4, 1.0, 0, 1, 0, 1, 1),
    (70, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 1), (5, 0.0, 70, 0.0, 0, 0.0, 0, 0, 0, 0, 1), (9, 0.0, 0, 0.0, 25, 0.0, 0, 0, 0, 0, 1),
)


def fit_tree(rows: np.ndarray, good: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, below, from there up), or the share of good rows in a leaf."""
    if depth == 0 or good.min() == good.max():
        return float(good.mean())
    best = (np.inf, 0, 0.0)
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for at in (values[1:] + values[:-1]) / 2:
            high = rows[:, k] >= at
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (good[high], good[~high]))
            if impurity < best[0] - 1e-9:
                best = (impurity, k, float(at))
    if best[0] == np.inf:
        return float(good.mean())
    high = rows[:, best[1]] >= best[2]
    return best[1], best[2], fit_tree(rows[~high], good[~high], depth - 1), fit_tree(rows[high], good[high], depth - 1)


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[3] if row[tree[0]] >= tree[1] else tree[2]
    return tree >= 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    """The blocks of article text of one page, joined by single spaces."""
    blocks = blocks_of(page)
    return " ".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if is_main(tree, row))


def extract_main_text(pages: DataFrame, labelled_blocks=LABELLED_BLOCKS) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; null and empty pages have an empty text."""
    table = np.array(labelled_blocks, float)
    tree = fit_tree(with_link_runs(table[:, :-1]), table[:, -1])
    found = with_computed(pages.select("page_id", "url", "html"), "text", T.StringType(), ["html"], lambda pages: [main_text(p, tree) for p in pages])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
