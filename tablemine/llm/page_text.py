"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat list of text blocks.  Each block has its number of words, its link density (share of
words inside links), the same two numbers of the blocks before and after it, and whether it lies inside an
article element or inside page furniture such as menus and adverts.  A decision tree trained on a small table of
labelled blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm.decision_tree import fit_tree, score_row
from tablemine.sources.tables import load

# Elements whose content is never text of the page.  The first hold no markup: they end at their closing tag or, without
# one, with the page.  The others hide what lies between their two tags; a tag without its partner hides nothing.
RAW_TEXT = {tag: re.compile(rf"</{tag}\s*+>|\Z", re.I) for tag in "script style title iframe textarea".split()}
HIDDEN = frozenset("noscript template svg math object select button canvas audio video".split())
# Of these, the next opening tag ends one that is still open.
NEVER_NESTED = frozenset("select button noscript".split())
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>
    |</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SPACE = frozenset("br td th".split())
CONTAINERS = frozenset("article aside body dialog div fieldset footer form header main menu nav ol section table ul".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
# Words in the class, id or role of an element that mark its content as page furniture.
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter
    notice notices notification pager pagination popup privacy promo promotion recommended related replies respond search share sharing
    sidebar signup skip social sponsor sponsored subscribe tags toolbar widget""".split())
# Furniture whose articles are teasers or comments, never the page's own article.
APART = frozenset("aside footer menu nav".split())
APART_WORDS = frozenset("comment comments discussion recommended related replies respond".split())
# Classes and ids of article elements that are reader comments or adverts; "comments-open" is an ordinary article.
MARKED_ARTICLE = re.compile(r"""(?:^|[\s"'])(?:(?:div-|li-)?comment(?:-(?:body|item|\d+))?|comments|ads?|adverts?|advertisement|promo|sponsored)(?:$|[\s"'])""", re.I)
LABELLING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Labelled blocks: inside furniture, inside an article; words and link density of the block, of the block before
# and of the block after (0, 0 at the ends of a page); 1 for main text.
LABELLED_BLOCKS = np.array([
    # menus, breadcrumbs and footers
    (1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (1, 0, 2, 1.0, 1, 1.0, 12, 0.0, 0), (1, 0, 9, 0.0, 60, 0.0, 0, 0.0, 0),
    (1, 0, 25, 0.2, 80, 0.0, 0, 0.0, 0), (1, 0, 4, 0.0, 3, 1.0, 5, 0.0, 0), (0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0),
    (0, 0, 3, 1.0, 2, 1.0, 40, 0.0, 0), (0, 0, 8, 0.9, 30, 0.0, 6, 1.0, 0), (0, 0, 5, 0.6, 45, 0.0, 0, 0.0, 0),
    (0, 0, 12, 1.0, 10, 1.0, 14, 1.0, 0), (0, 0, 9, 0.8, 60, 0.0, 70, 0.0, 0), (0, 0, 15, 0.9, 3, 1.0, 80, 0.0, 0), (0, 0, 20, 1.0, 50, 0.0, 60, 0.0, 0),
    (0, 0, 2, 1.0, 72, 0.0, 2, 1.0, 0), (0, 0, 3, 1.0, 90, 0.0, 1, 1.0, 0), (0, 0, 1, 1.0, 2, 1.0, 75, 0.0, 0), (0, 0, 2, 1.0, 55, 0.0, 64, 0.0, 0),
    # adverts, notices, forms and reader comments
    (1, 0, 10, 0.0, 1, 1.0, 9, 0.0, 0), (1, 0, 35, 0.0, 2, 1.0, 50, 0.0, 0), (1, 1, 12, 0.0, 70, 0.0, 65, 0.0, 0), (1, 1, 3, 1.0, 55, 0.0, 4, 1.0, 0),
    (1, 1, 60, 0.0, 5, 0.0, 48, 0.0, 0), (1, 0, 70, 0.0, 6, 0.0, 52, 0.0, 0), (1, 1, 1, 0.0, 20, 0.0, 2, 0.0, 0), (1, 0, 120, 0.1, 90, 0.0, 75, 0.0, 0),
    # short lines between other short lines on pages without an article element
    (0, 0, 2, 0.0, 3, 0.0, 2, 0.0, 0), (0, 0, 4, 0.0, 2, 1.0, 3, 0.0, 0), (0, 0, 5, 0.0, 60, 0.0, 0, 0.0, 0), (0, 0, 3, 0.0, 0, 0.0, 1, 1.0, 0),
    (0, 0, 6, 0.0, 4, 0.5, 5, 1.0, 0), (0, 0, 1, 0.0, 1, 1.0, 4, 0.0, 0),
    # headings and paragraphs of articles
    (0, 1, 8, 0.0, 10, 0.0, 60, 0.0, 1), (0, 1, 2, 0.0, 9, 0.0, 3, 0.0, 1), (0, 1, 1, 0.0, 40, 0.0, 55, 0.0, 1), (0, 1, 55, 0.0, 8, 0.0, 70, 0.0, 1),
    (0, 1, 90, 0.1, 65, 0.0, 7, 0.0, 1), (0, 1, 30, 0.4, 45, 0.1, 12, 0.0, 1), (0, 1, 3, 1.0, 50, 0.0, 44, 0.0, 1), (0, 1, 250, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 1, 5, 0.0, 1, 1.0, 11, 0.0, 1), (0, 1, 4, 0.5, 35, 0.0, 9, 0.0, 1), (0, 1, 6, 1.0, 6, 1.0, 7, 1.0, 1), (0, 1, 1, 1.0, 12, 0.0, 1, 1.0, 1),
    # paragraphs and headings on pages without an article element
    (0, 0, 60, 0.0, 5, 0.0, 80, 0.0, 1), (0, 0, 110, 0.1, 70, 0.0, 95, 0.0, 1), (0, 0, 35, 0.0, 40, 0.0, 50, 0.1, 1), (0, 0, 18, 0.0, 75, 0.0, 60, 0.0, 1),
    (0, 0, 45, 0.2, 2, 1.0, 66, 0.0, 1), (0, 0, 80, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 7, 0.0, 2, 1.0, 58, 0.0, 1), (0, 0, 6, 0.0, 62, 0.0, 71, 0.0, 1),
    (0, 0, 28, 0.0, 1, 1.0, 33, 0.0, 1), (0, 0, 150, 0.0, 60, 0.0, 4, 1.0, 1), (0, 0, 17, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 9, 0.0, 0, 0.0, 0, 0.0, 1),
])


class Container(NamedTuple):
    """An open element: whether it lies in furniture that has no article of the page, in how many other pieces of
    furniture, whether in an article, and how many of those pieces are around the outermost article element."""

    tag: str = ""
    apart: bool = False
    furniture: int = 0
    article: bool = False
    around: int | None = None


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """``(text, link density, inside furniture, inside an article)`` for each non-empty block in page order."""
    blocks, parts, linked = [], [], []
    # Open containers.  Those around the page's own article may look like furniture ("has-sidebar"), so an outermost
    # article starts afresh and remembers how many such containers are around it.
    context, depth, position = [Container()], 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(html.unescape("".join(linked)).split())
            blocks.append((text, min(1.0, words / len(text.split())), context[-1]))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if depth:
                linked.append(text)

    for start, end, tag, closing, attributes in _visible_markup(page):
        add(page[position:start])
        position = end
        if tag == "a":
            depth = 0 if closing else 1
            linked.append(" ")
        elif tag in SPACE:
            parts.append(" ")
            linked.append(" ")
        elif tag and tag not in INLINE:
            close()
            depth = 0
            if tag in CONTAINERS:
                _move(context, tag, closing, attributes, not blocks)
    add(page[position:])
    close()
    # The page's own articles have the fewest such containers around them; those further in are teasers in a sidebar.
    fewest = min((c.around for *_, c in blocks if c.around is not None and not c.apart), default=0)
    return [(text, links, c.apart or c.furniture > 0 or (c.around or 0) > fewest, c.article) for text, links, c in blocks]


def _visible_markup(page: str) -> list[tuple[int, int, str, bool, str]]:
    """``(start, end, tag, closing, attributes)`` of all markup; hidden elements are one piece without a tag."""
    pieces, opened, position = [], {tag: [] for tag in HIDDEN}, 0
    while markup := MARKUP.search(page, position):
        start, position = markup.span()
        tag, closing, attributes = (markup[2] or "").lower(), bool(markup[1]), markup[3] or ""
        # Only drawings and formulas, and what lies in them, can close themselves.
        empty = attributes.endswith("/") and (tag in ("svg", "math") or bool(opened["svg"] or opened["math"]))
        if tag in RAW_TEXT:
            if not closing and not empty:
                position = RAW_TEXT[tag].search(page, position).end()
            tag = ""
        elif tag in HIDDEN:
            places = opened[tag]
            if closing:
                # Places inside an element that is one piece by now are out of date.
                while places and (places[-1] >= len(pieces) or pieces[places[-1]][2] != f"<{tag}"):
                    places.pop()
                if places:
                    start = pieces[places[-1]][0]
                    del pieces[places.pop():]
                tag = ""
            elif empty:
                tag = ""
            else:
                if tag in NEVER_NESTED:
                    places.clear()
                places.append(len(pieces))
                tag = f"<{tag}"
        pieces.append((start, position, tag, closing, attributes))
    return [(start, end, "" if tag.startswith("<") else tag, closing, attributes) for start, end, tag, closing, attributes in pieces]


def _move(context: list[Container], tag: str, closing: bool, attributes: str, first: bool) -> None:
    """Enter or leave a container; a closing tag without its opening one changes nothing.

    ``first`` says that no text stands before it: a form that begins the page holds the page, not just fields.
    """
    if closing:
        for k in range(len(context) - 1, 0, -1):
            if context[k].tag == tag:
                del context[k:]
                return
        return
    outer, labels = context[-1], LABELLING.findall(attributes)
    if tag in ARTICLE:
        marked = any(MARKED_ARTICLE.search(value) for value in labels)
        if tag == "main":
            context.append(Container(tag, marked, 0, True, None))
        elif outer.around is None:
            context.append(Container(tag, outer.apart or marked, 0, True, outer.furniture))
        else:
            context.append(outer._replace(tag=tag, apart=outer.apart or marked))
        return
    named = {word for value in labels for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())} if tag != "body" else set()
    if tag == "form" and first:
        furniture = bool(named & FURNITURE_WORDS - {"form"})
    else:
        furniture = tag in FURNITURE or tag == "header" and not outer.article or bool(named & FURNITURE_WORDS)
    context.append(outer._replace(tag=tag, apart=outer.apart or tag in APART or bool(named & APART_WORDS), furniture=outer.furniture + furniture))


def main_text(page: str | None, tree) -> str:
    """The blocks of a page that the tree takes for main text, joined by blank lines."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((len(text.split()), links) for text, links, _, _ in blocks), (0, 0.0)]
    return "\n\n".join(text for k, (text, _, furniture, article) in enumerate(blocks)
                       if score_row(tree, (furniture, article, *sizes[k + 1], *sizes[k], *sizes[k + 2])) >= 0.5)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", labelled: np.ndarray = LABELLED_BLOCKS) -> DataFrame:
    """``pages`` with the main text in ``text_col`` instead of ``html_col``.

    Null and empty pages, and pages without main text, give an empty text.  Rows that repeat are read each; other
    columns are passed on, apart from one already named ``text_col``, which is replaced.  An empty table gives an
    empty result.
    """
    tree = fit_tree(labelled[:, :-1], labelled[:, -1])

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, tree))

    others = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, extract(html_col).alias(text_col))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
