"""The main text of web pages, by their markup and by what nearby pages share.

Pages are sorted by host and URL path, so a page's nearest URL is the one
before or after it. Where markup names the article, the article is the text:
copies of it on the same host share its lines, which must stay. On other pages
the lines that a longest common subsequence aligns with the nearest page are
the site's, not the page's, and are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package

# Elements that hold no main text.
SKIPPED = frozenset("aside button dialog footer form head iframe nav noscript object script select style svg template textarea title".split())
# Words in an element's class, id or role that tell the same.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that end where the next one of their kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+")
# Words that may stand beside them in a longer name: ``site-nav`` is a menu, ``related-work`` and ``long-form`` are not.
PLACE_NAMES = frozenset("area bar block bottom box container content inner items left links list main outer page right section site slot top unit user wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Page(NamedTuple):
    """Text blocks in page order; how surely each is main text: 2 article, 1 main, 0 other."""

    blocks: list[str]
    places: list[int]


def tells_other_text(names: str) -> bool:
    """Whether one of an element's names says that it holds no main text; all words of a name must agree."""
    words = (set(NAME.findall(name)) for name in names.lower().split())
    return any(own & SKIPPED_NAMES and own <= SKIPPED_NAMES | PLACE_NAMES for own in words)


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, place
        self.parts: list[str] = []
        self.page = Page([], [])

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.page.blocks.append(text)
            self.page.places.append(self._state()[1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            ends = SIBLINGS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in ends:
                    del self.open[depth:]
                    break
                if self.open[depth][0] not in INLINE:
                    break
        skipped, place = self._state()
        # Inside an article, an id is a place to link to.
        names = " ".join(value for key, value in attrs if value and (key in ("class", "role") or (key == "id" and not place)))
        skipped = skipped or tag in SKIPPED or (tag == "header" and not place)
        if tag not in ("html", "body", "article", "main") and tag not in HEADINGS:
            skipped = skipped or tells_other_text(names)
        elif tag == "article":
            skipped = skipped or bool(set(NAME.findall(names.lower())) & {"comment", "comments", "reply"})
        place = max(place, {"article": 2, "main": 1}.get(tag, 0))
        self.open.append((tag, skipped, place))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)


def page_blocks(html: str | None) -> Page:
    """Text blocks of a page, without those that markup tells are not main text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.page


def _prefix_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        both = row & where.get(line, 0)
        row = ((row + both) | (row - both)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def shared_lines(a: list[str], b: list[str], start: int = 0) -> set[int]:
    """Positions in ``a`` of the lines of a longest common subsequence with ``b``."""
    found: set[int] = set()
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        found.add(start + head)
        head += 1
    a, b, start = a[head:], b[head:], start + head
    while a and b and a[-1] == b[-1]:
        found.add(start + len(a) - 1)
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return found
    if len(a) == 1:
        return found | ({start} if a[0] in b else set())
    half = len(a) // 2
    cut = int(np.argmax(_prefix_lengths(a[:half], b) + _prefix_lengths(a[half:][::-1], b[::-1])[::-1]))
    return found | shared_lines(a[:half], b[:cut], start) | shared_lines(a[half:], b[cut:], start + half)


def own_text(page: Page, near: Page | None) -> str:
    """Main text of a page, given the page of the nearest URL."""
    surest = max(page.places, default=0)
    blocks = [b for b, place in zip(*page) if place == surest]
    if not surest and near is not None:
        drop = shared_lines(blocks, [b for b, place in zip(*near) if not place])
        blocks = [b for i, b in enumerate(blocks) if i not in drop]
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: the id and URL columns, ``text`` and ``n_chars``.

    Blocks stand in page order, one a line, with references decoded and white
    space made single. Null pages give an empty text; null URLs count as one
    host of their own; repeated URLs are neighbours. A page that is alone with
    its host in its range of URLs is compared with none.
    """
    ship_package(pages.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = pages.select(
        F.regexp_extract(url, "^(?:[^:/?#]+:)?//([^/?#]*)", 1).alias("_host"),
        F.regexp_extract(url, "^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1).alias("_path"),
        F.col(id_column).alias("_id"), F.col(url_column).alias("_url"), F.col(html_column).alias("_html"),
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                host, path, key, address, html = (column[i].as_py() for column in batch.columns)
                yield host, path, key, address, page_blocks(html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            keys, urls, texts = zip(*held)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, schema[0]), pa.array(urls, pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, url_column, "text", "n_chars"],
            )

        schema = [pa.int32() if kinds[id_column] == "int" else pa.string() if kinds[id_column] == "string" else pa.int64()]
        before, now, size = None, None, 0
        for after in parsed(batches):
            if now is not None:
                held.append((now[2], now[3], own_text(now[4], nearest(before, now, after))))
                size += len(held[-1][2])
                if size > 8_000_000:
                    yield batch()
                    size = 0
            before, now = now, after
        if now is not None:
            held.append((now[2], now[3], own_text(now[4], nearest(before, now, None))))
        if held:
            yield batch()

    order = ["_host", "_path", "_id"]
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(extract, f"`{id_column}` {kinds[id_column]}, `{url_column}` string, text string, n_chars long")
    )


def nearest(before: tuple | None, now: tuple, after: tuple | None) -> Page | None:
    """Of the neighbours on the same host, the page whose path shares the longest beginning."""
    near = [p for p in (before, after) if p is not None and p[0] == now[0]]
    return max(near, key=lambda p: len(commonprefix([p[1], now[1]])))[4] if near else None
