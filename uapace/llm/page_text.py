"""The main text of web pages, found by how densely each part of a page is filled with text.

Every block of a page gets its characters per tag, lowered where much of the text is in links. The
block whose children add up to the most holds the main text; the least density between it and
the body is the threshold for blocks elsewhere (Sun, Song and Liao, "DOM based content extraction via text
density", 2011). Blocks that say what they are, such as menus, adverts or comments, take no
part, and where a page marks its articles, whole articles are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that hold no main text, whatever is in them.
DROPPED = set(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script select style svg template"
    " textarea title video".split()
)
DROPPED_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words in a class or id that tell the same. Stems stand for all words that begin with them.
DROPPED_NAMES = "ad ads adv consent disqus gdpr login masthead modal nav overlay pager reply replies respond share signup skip social".split()
DROPPED_STEMS = (
    "advert adsense banner breadcrumb comment cookie copyright disclaimer footer menu navbar navigation newsletter notice"
    " notification pagination popup promo recommend related sharing sidebar sponsor subscri toolbar widget".split()
)
NAMES = re.compile(rf"(?<![a-z])(?:(?:{'|'.join(DROPPED_NAMES)})(?![a-z])|{'|'.join(DROPPED_STEMS)})")
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
# An element that begins ends these open ones, unless one of the second kind is in between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ARTICLES = ("article", "main")
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a tag that the page's end cuts off
BESIDE_TEXT = set("h1 h2 h3 h4 h5 h6 p blockquote pre".split())  # belong to the text that they stand beside


class Page(HTMLParser):
    """The blocks of a page in order, block 0 being its body, and the text in each.

    Elements within a line belong to their block; only those to drop have an entry of their own.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.names, self.parents, self.lasts = ["body"], [0], [0]
        self.marks = [""]  # why a block may have to go: by "tag" or by "name"
        self.tags, self.links = [1], [0]
        self.texts: list[tuple[int, bool, str]] = []
        self.open, self.in_link = [0], False
        self.counts: Counter[str] = Counter()  # of open elements by name
        self.feed(UNFINISHED.sub("", html))
        self.close()
        self._leave(0)

    def _leave(self, depth: int) -> None:
        """Close all open blocks from ``depth`` on."""
        while len(self.open) > depth:
            left = self.open.pop()
            self.lasts[left] = len(self.names)
            self.counts[self.names[left]] -= 1
        self.in_link = False

    def _end(self, ended: set[str], within: set[str]) -> None:
        """Close the innermost open element named in ``ended``, unless it is outside one named in ``within``."""
        if not any(self.counts[x] for x in ended):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name in ended:
                self._leave(depth)
                return
            if name in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        self.tags[self.open[-1]] += 1
        if tag == "a":
            self.links[self.open[-1]] += 1
            self.in_link = True
        if tag in VOID:
            self.texts.append((self.open[-1], False, "\n" if tag == "hr" else " "))
            return
        mark = _mark(tag, dict(attrs)) if attrs or tag in DROPPED or tag in ("form", "header") else ""
        top = self.names[self.open[-1]]
        if tag in BLOCKS or mark or (len(self.open) > 1 and top not in BLOCKS):
            self.open.append(len(self.names))
            self.counts[tag] += 1
            self.names.append(tag)
            self.parents.append(self.open[-2])
            self.lasts.append(0)
            self.marks.append(mark)
            self.tags.append(1)
            self.links.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        self._end({tag}, set() if tag in BLOCKS - {"p"} else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.in_link, data))


def _mark(tag: str, attrs: dict[str, str | None]) -> str:
    style = (attrs.get("style") or "").replace(" ", "").lower()
    if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style:
        return "tag"
    named = HUMP.sub("-", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower()
    if (attrs.get("role") or "").lower() in DROPPED_ROLES or NAMES.search(named) or tag == "form":
        return "name"
    return "header" if tag == "header" or re.search(r"(?<![a-z])header(?![a-z])", named) else ""


def _kept(page: Page, chars: list[int]) -> list[bool]:
    """Which blocks remain after those that say they are not main text have gone."""
    kept, in_article = [True] * len(page.names), [False] * len(page.names)
    for k in range(1, len(kept)):
        up = page.parents[k]
        kept[k] = kept[up] and page.marks[k] != "tag"
        in_article[k] = in_article[up] or page.names[k] in ARTICLES
    first = next((k for k, name in enumerate(page.names) if kept[k] and name in ARTICLES), None)
    headings = [0, *accumulate(name == "h1" for name in page.names)]
    for k in range(1, len(kept)):
        kept[k] &= kept[page.parents[k]]
        if not kept[k] or page.marks[k] in ("", "tag") or (page.marks[k] == "header" and in_article[k]):
            continue
        # A frame around the whole page may have such a name too, as in "with-sidebar".
        if first:
            kept[k] = first in range(k, page.lasts[k])
        else:
            kept[k] = 2 * chars[k] > chars[0] and headings[page.lasts[k]] > headings[k]
    return kept


def _densities(page: Page, kept: list[bool]) -> tuple[list[float], list[float]]:
    """Each block's density, and the sum of its children's, its own text being one of them."""
    count = len(page.names)
    own = [0] * count
    linked = [0] * count
    for k, in_link, text in page.texts:
        if kept[k]:
            own[k] += len(text)
            linked[k] += len(text) * in_link
    chars, tags, links = own.copy(), page.tags.copy(), page.links.copy()
    for k in range(count - 1, 0, -1):
        if kept[k]:
            up = page.parents[k]
            chars[up] += chars[k]
            linked[up] += linked[k]
            tags[up] += tags[k]
            links[up] += links[k]
    share = linked[0] / max(chars[0], 1)

    def density(chars: int, tags: int, linked: int, links: int) -> float:
        if not chars:
            return 0.0
        base = math.log(chars / max(chars - linked, 1) * max(linked, 1) + share * chars + math.e)
        return chars / tags * math.log(max(chars / max(linked, 1) * tags / max(links, 1), 1)) / math.log(base)

    densities = [density(*x) if kept[k] else 0.0 for k, x in enumerate(zip(chars, tags, linked, links, strict=True))]
    sums = [density(n, 1, 0, 0) if kept[k] else 0.0 for k, n in enumerate(own)]
    for k in range(1, count):
        sums[page.parents[k]] += densities[k]
    return densities, sums


def _chosen(page: Page, kept: list[bool]) -> list[bool]:
    """Which blocks' text is main text."""
    densities, sums = _densities(page, kept)
    for name in ARTICLES:
        tops: list[int] = []  # outermost ones with text
        for k, own in enumerate(page.names):
            if own == name and densities[k] and (not tops or k >= page.lasts[tops[-1]]):
                tops.append(k)
        if tops:
            break
    inside = [k for top in tops or [0] for k in range(top, page.lasts[top])]
    best = max(inside, key=lambda k: (sums[k], -k))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    least = min(densities[k] for k in path)
    chosen = [False] * len(kept)

    def take(top: int) -> None:
        for k in range(top, page.lasts[top]):
            chosen[k] = kept[k]

    if tops:
        for top in tops:
            if top in path or densities[top] >= least:
                take(top)
        return chosen
    take(best)
    around = set(path[1:])
    for k in around:
        chosen[k] = True
    for k in range(1, len(kept)):
        if not chosen[k] and page.parents[k] in around and (densities[k] >= least or page.names[k] in BESIDE_TEXT):
            take(k)
    return chosen


def main_text(html: str) -> str:
    """The blocks of main text in ``html``, with a blank line between them."""
    page = Page(html)
    chars = [0] * len(page.names)
    for k, _, text in page.texts:
        chars[k] += len(text)
    for k in range(len(chars) - 1, 0, -1):
        chars[page.parents[k]] += chars[k]
    chosen = _chosen(page, _kept(page, chars))
    blocks, at = [[]], None
    # What follows an inner block is a block of its own.
    for k, _, text in page.texts:
        if k != at and (page.names[k] in BLOCKS or k == 0):
            blocks.append([])
            at = k
        if chosen[k]:
            blocks[-1].append(text)
    return "\n\n".join(x for x in (" ".join("".join(parts).split()) for parts in blocks) if x)


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and ``n_chars``, its code points.

    References to characters are decoded, and white space within a block, no-break spaces included, becomes
    one blank. Null and empty pages, and pages without main text, have an empty text. Repeated
    rows are returned each. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text((x.as_py() or b"").decode("utf-8", "replace")) for x in batch.column(len(keep))]
            sizes = pa.array([len(x) for x in texts], pa.int64())
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), sizes], names)

    own = [F.col(c).alias(f"_{k}") for k, c in enumerate(keep)]
    rows = pages.select(*own, F.col(html_col).cast("binary").alias("_html"))
    names = [*rows.columns[:-1], "text", "n_chars"]
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema][:-1]
    found = rows.mapInArrow(extract, ", ".join([*kinds, "text string", "n_chars bigint"]))
    return found.toDF(*keep, "text", "n_chars")
