"""Main text of web pages from flat text blocks and a small decision tree.

The page is cut into blocks of text at block-level tags. Each block is described by its word
count and link density, those of the blocks before and after it, and the kind of page region it
stands in. A decision tree, grown from the labelled blocks below, keeps or drops it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags, and other declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|object|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>"']++|"[^"]*"|'[^']*')*+/?>|[^>]*(?:>|\Z))
    |<[!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table figure dialog menu details p blockquote".split())
ARTICLE = frozenset(("main", "article"))
AROUND = frozenset("nav footer aside form dialog menu".split())
#: Words in a class, id or role that mark a region as something other than the article.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

FEATURES = ("region", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Labelled blocks: region (1 in an article, 0 anywhere, -1 in menus, adverts and the like), then word
#: count and per cent of words in links of the block, the one before and the one after; 1 = main text.
LABELLED_BLOCKS = """
 1   9   0    6   0   84   0  1
 1  84   0    9   0   61   0  1
 1   3   0   52   0   47   0  1
 1   1   0    7   0    2   0  1
 1  12 100   70   0   66   0  1
 1  40  30   25   0   18   0  1
 1   6   0    1 100    5   0  1
 1 150   2   90   0    8   0  1
 1   2   0    1   0    0   0  1
 1  18   0    6   0    9   0  1
 1  55   0    4   0   11  30  1
-1   1 100    0   0    1 100  0
-1   7   0    1 100    9   0  0
-1  14   0   80   0    0   0  0
-1  45   0   60   0   52   0  0
-1  90   5   30   0   40   0  0
-1   4  50    2 100    3 100  0
-1  25   0    5   0    8   0  0
-1   2   0   55   0   70   0  0
-1 120   0    0   0    4   0  0
-1  70   0    9   0    8   0  0
-1 200   0  100   0    0   0  0
-1  64   0   70   0    6  50  0
-1  11   0  120   0   95   0  0
 0  65   0   48   0   70   0  1
 0  40   3   12   0   55   0  1
 0  32   0    4  50   41   0  1
 0  24   0   30   0   36   5  1
 0  18   0   60   0   45   0  1
 0  13   0   75   0   20   0  1
 0  66   0   65   0    0   0  1
 0  60   0    0   0    0   0  1
 0  28   0   30   0    0   0  1
 0   1 100    0   0  200   0  0
 0   1 100   90   0    0   0  0
 0  30 100   30 100   30 100  0
 0  25 100    0   0   40 100  0
 0   8   0   40   0   62   0  1
 0   7   0    2 100   58   0  1
 0   5   0   90   0   33   0  1
 0  95   8   22   0    6  80  1
 0   1 100    1 100    1 100  0
 0   2 100    3 100    2  50  0
 0   6   0    1 100    2 100  0
 0   9   0    3 100    4  90  0
 0   4   0    2 100    1 100  0
 0  12  90   10  85   14  95  0
 0  30  75    8  90   11  80  0
 0  22  60   15  70    9 100  0
 0   3   0    6   0    4   0  0
 0   5   0    4  40    7   0  0
 0   8   0    9   0    3  60  0
 0   2   0   35   0    1 100  0
 0  10   0    5  60    0   0  0
"""


@dataclass
class _Block:
    region: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


def text_blocks(page: str) -> list[tuple[int, str, int]]:
    """The page's blocks in order: region, text with single spaces, and words inside links.

    Broken markup is read as browsers do in simple cases: missing end tags end with the element
    around them, and an unfinished comment or script runs to the end of the page.
    """
    blocks, block, links, at = [], _Block(0), 0, 0
    regions: list[tuple[str, int]] = []

    def take(raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        if text:
            block.text.append(text)
            if links:
                block.linked += len(text.split())

    def close() -> None:
        if text := " ".join("".join(block.text).split()):
            blocks.append((block.region, text, block.linked))

    for m in MARKUP.finditer(page):
        take(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in ("a", "br"):
            links = int(not m["end"]) if tag == "a" else links
            if tag == "br":
                block.text.append(" ")
        if not tag or tag in INLINE and not (tag == "span" and NAMES.search(m["rest"])):
            continue
        close()
        region = regions[-1][1] if regions else 0
        if tag in CONTAINERS:
            if not m["end"]:
                if tag == "p" and regions and regions[-1][0] == "p":
                    regions.pop()
                    region = regions[-1][1] if regions else 0
                region = _region(tag, m["rest"], region)
                regions.append((tag, region))
            elif any(t == tag for t, _ in regions):
                while regions.pop()[0] != tag:
                    pass
                region = regions[-1][1] if regions else 0
            links = 0
        block = _Block(region)
    take(page[at:])
    close()
    return blocks


def _region(tag: str, rest: str, around: int) -> int:
    """The region kind that an element opens inside a region of kind `around`."""
    if around < 0 or tag in AROUND or tag == "header" and around < 1:
        return -1
    if tag in ARTICLE and not HIDDEN.search(rest):
        # Names of an article tell how the page looks around it, such as has-sidebar.
        return 1
    names = " ".join("".join(x) for x in NAMES.findall(rest)).lower()
    if HIDDEN.search(rest) or tag not in ("html", "body") and AROUND_WORDS.intersection(re.split(r"[^a-z]+", names)):
        return -1
    return around


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a share of main text, or (feature, limit, below, above)."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return float(share)
    splits = []
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, k] < limit
            impurity = sum(labels[s].var() * s.sum() for s in (low, ~low))
            splits.append((round(float(impurity), 9), k, float(limit)))
    if not splits:
        return float(share)
    _, k, limit = min(splits)
    low = rows[:, k] < limit
    return k, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_classifier():
    """The tree grown from the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The blocks of a page that the tree keeps, joined by line breaks; empty for a null page."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((n := len(text.split()), 100 * linked / n) for _, text, linked in blocks), (0, 0.0)]
    kept = []
    for i, (region, text, _) in enumerate(blocks):
        row, node = (region, *sizes[i + 1], *sizes[i], *sizes[i + 2]), block_classifier()
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] < node[1] else node[3]
        if node >= 0.5:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add `text`: the main text of each page, empty where the page is null or holds none.

    Character references are decoded and white space inside a block becomes one space. Every row
    is kept, repeated ones too; an existing `text` column is replaced.
    """

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in batch], dtype=object)

    return pages.withColumn("text", text(page))
