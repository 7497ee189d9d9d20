"""The HTML outline stage.

Archived pages are parsed inside Spark tasks with the standard library's
``html.parser``, one Arrow batch at a time (``mapInArrow``).  The stage emits
only *structure*: tables as rows of cells (with their texts, first link and
span, class), side blocks of game pages, filter tables and so on.  Every
rule after that (which row to skip, which cell holds what, how to read a
value) is a Column expression in ``operators.extract``.

Outlines are small compared to page bodies, so pages are outlined where they
are read and only outlines move through later shuffles.  List pages grow with
the number of players, teams or series: their tables are outlined while they
are read, in parts of some rows, so no page is ever held as a tree.

The tree builder copes with what real pages carry: unclosed ``p``, ``li``,
``tr``, ``td`` and ``th``; void elements; stray end tags; entities (decoded
in text and attributes); and documents cut off mid-way.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Tasks receive this module's code by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPREAD_SETTING = "riftstats.parse.partitions"
#: Pages, or rows of list tables, in one batch of outlines.
PAGES_PER_BATCH = 500
#: Rows of a list table in one part of its outline.
ROWS_PER_PART = 250
#: Bytes of a page that are parsed at once.
PIECE_BYTES = 1 << 18
#: Different start tags that a task remembers.
KNOWN_TAGS = 10_000

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close an open element, and where that search stops.
_IMPLIED_END = {
    "p": ({"p"}, {"div", "td", "th", "li", "table", "body", "html"}),
    "li": ({"li"}, {"ul", "ol", "table", "body", "html"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot", "body", "html"}),
    "td": ({"td", "th"}, {"tr", "table", "body", "html"}),
    "th": ({"td", "th"}, {"tr", "table", "body", "html"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table", "body", "html"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table", "body", "html"}),
}


# Text and the start or end tag after it, as usually written; the standard parser reads all else.
_USUAL = re.compile(r'([^<]*)<(?:([a-zA-Z][a-zA-Z0-9]*(?: [a-zA-Z][a-zA-Z0-9-]*="[^"]*")*)|/([a-zA-Z][a-zA-Z0-9]*))>')
_ATTRIBUTE = re.compile(r' ([a-zA-Z][a-zA-Z0-9-]*)="([^"]*)"')


class Node:
    """An element: tag, attributes, parent, and where its descendants and texts are in the page."""

    __slots__ = ("page", "tag", "attrs", "classes", "parent", "at", "end", "text_at", "text_end")

    def __init__(self, page: _Page, tag: str, attrs: dict[str, str], classes: frozenset[str], parent: Node | None):
        self.page, self.tag, self.attrs, self.classes, self.parent = page, tag, attrs, classes, parent
        self.at, self.text_at = len(page.nodes), len(page.texts)
        self.end = self.text_end = sys.maxsize

    def iter(self) -> list[Node]:
        """Descendant elements in document order (self excluded)."""
        return self.page.nodes[self.at + 1 : self.end]

    def find_all(self, tag: str, *classes: str) -> list[Node]:
        found = [n for n in self.iter() if n.tag == tag]
        return [n for n in found if n.classes.issuperset(classes)] if classes else found

    def find(self, tag: str, *classes: str) -> Node | None:
        for n in self.iter():
            if n.tag == tag and n.classes.issuperset(classes):
                return n
        return None

    def strings(self) -> list[str]:
        return self.page.texts[self.text_at : self.text_end]

    def text(self) -> str:
        """All text joined as is (trim the result for the "joined then trimmed" mode)."""
        return "".join(self.strings())

    def text_nodes(self) -> str:
        """Each text node trimmed, then joined without separator."""
        return "".join([s.strip() for s in self.strings()])


class _Page(HTMLParser):
    """A page as lists of its elements and texts, both in document order.

    ``tags`` remembers start tags that were read before, on any page.
    """

    def __init__(self, tags: dict):
        super().__init__(convert_charrefs=True)
        self.tags = tags
        self.nodes: list[Node] = []
        self.texts: list[str] = []
        self.root = Node(self, "#document", {}, frozenset(), None)
        self.nodes.append(self.root)
        self.stack = [self.root]

    def read(self, pieces: Iterator[str]) -> Iterator[None]:
        """Parse a page piece by piece, with a pause after each; never raises on malformed input."""
        try:
            for piece in pieces:
                self.feed(piece)
                yield
            self.close()
        except Exception:  # markup that the standard parser gives up on
            pass
        self.close_from(1)

    def feed(self, data: str) -> None:
        """Parse ``data``, which ends before a tag or with the page."""
        at, size = 0, 1
        while at < len(data):
            if not self.rawdata and self.cdata_elem is None:
                at, size = self.feed_usual(data, at), 1
            # Markup that stays open takes more text each time.
            end = data.find("<", at + size)
            end = len(data) if end < 0 else end
            super().feed(data[at:end])
            at, size = end, size * 2

    def feed_usual(self, data: str, at: int) -> int:
        """Parse usual markup from ``at`` on; where it ends."""
        while found := _USUAL.match(data, at):
            text, start, end = found.groups()
            if start:
                known = self.tags.get(start) or self.known(start)
                if known[0] in self.CDATA_CONTENT_ELEMENTS:
                    break
            if text:
                self.texts.append(unescape(text))
            if start:
                self.open(*known)
            else:
                self.handle_endtag(end.lower())
            at = found.end()
        return at

    def known(self, start: str) -> tuple[str, dict[str, str], frozenset[str]]:
        """Tag, attributes and classes of a usual start tag."""
        attrs = {name.lower(): unescape(value) for name, value in _ATTRIBUTE.findall(start)}
        if len(self.tags) >= KNOWN_TAGS:
            self.tags.clear()
        self.tags[start] = start.partition(" ")[0].lower(), attrs, frozenset(attrs.get("class", "").split())
        return self.tags[start]

    def open(self, tag: str, attrs: dict[str, str], classes: frozenset[str], empty: bool = False) -> None:
        rule = _IMPLIED_END.get(tag)
        if rule:
            closes, stops = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    self.close_from(i)
                    break
                if t in stops:
                    break
        node = Node(self, tag, attrs, classes, self.stack[-1])
        self.nodes.append(node)
        self.stack.append(node)
        self.opened(node)
        if empty or tag in VOID_TAGS:
            self.close_from(len(self.stack) - 1)

    def opened(self, node: Node) -> None:
        """Called with each element as it starts."""

    def close_from(self, i: int) -> None:
        """End the open elements from place ``i`` of the stack on."""
        at, text_at = len(self.nodes), len(self.texts)
        for node in self.stack[i:]:
            node.end, node.text_end = at, text_at
        del self.stack[i:]

    def handle_starttag(self, tag, attrs, empty=False):
        named = {k: (v if v is not None else "") for k, v in attrs}
        self.open(tag, named, frozenset(named.get("class", "").split()), empty)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, empty=True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close_from(i)
                return

    def handle_data(self, data):
        self.texts.append(data)


class _Table(_Page):
    """The rows of a page's first table with the given classes; each is dropped once it is outlined."""

    def __init__(self, tags: dict, classes: tuple[str, ...]):
        super().__init__(tags)
        self.wanted = classes
        self.table = self.row = None
        self.ended = False
        self.rows: list[dict] = []
        self.count = 0

    def opened(self, node):
        if self.row is not None:
            return
        # What is outside of rows is not looked at again.
        self.nodes.clear()
        self.texts.clear()
        if self.table is None:
            if node.tag == "table" and node.classes.issuperset(self.wanted):
                self.table = node
        elif node.tag == "tr" and not self.ended:
            self.row = node
            node.at = node.text_at = 0
            self.nodes.append(node)

    def close_from(self, i):
        row, table = self.row in self.stack[i:], self.table in self.stack[i:]
        super().close_from(i)
        if row:
            for tr in [self.row, *self.row.find_all("tr")]:
                self.rows.append({"pos": self.count, "ths": [th.text().strip() for th in tr.find_all("th")], "cells": [_cell(td) for td in tr.find_all("td")]})
                self.count += 1
            self.row = None
        self.ended = self.ended or table


def page_pieces(body: pa.Scalar) -> Iterator[str]:
    """The text of ``body`` in pieces that end before a tag."""
    data, at, size = memoryview(body.as_buffer() or b""), 0, PIECE_BYTES
    while at < len(data):
        piece = bytes(data[at : at + size])
        cut = len(piece) if at + size >= len(data) else piece.rfind(b"<")
        if cut > 0:
            yield piece[:cut].decode(errors="replace")
            at, size = at + cut, PIECE_BYTES
        else:
            size *= 2


# ---------------------------------------------------------------------------
# Running an outline function over a pages DataFrame


def whole_page(outline: Callable[[Node], dict]) -> Callable:
    """Outlines each page in one part, from its whole tree; for pages that do not grow."""
    def parts(pieces: Iterator[str], tags: dict) -> Iterator[dict]:
        page = _Page(tags)
        for _ in page.read(pieces):
            pass
        yield outline(page.root)

    return parts


def table_parts(*classes: str) -> Callable:
    """Outlines the first table with ``classes``, some rows at a time; each part has the header texts of the first row."""
    def parts(pieces: Iterator[str], tags: dict) -> Iterator[dict]:
        page, header, given = _Table(tags, classes), None, False
        for _ in page.read(pieces):
            header = page.rows[0]["ths"] if header is None and page.rows else header
            while len(page.rows) >= ROWS_PER_PART:
                yield {"found": True, "header": header, "rows": page.rows[:ROWS_PER_PART]}
                given = True
                del page.rows[:ROWS_PER_PART]
            if page.ended:
                break
        if page.rows or not given:
            header = page.rows[0]["ths"] if header is None and page.rows else header
            yield {"found": page.table is not None, "header": header, "rows": page.rows}

    return parts


def outline_pages(pages: DataFrame, outline: Callable, outline_type: str, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Apply ``outline`` to the ``body`` of every page, in Arrow batches.

    Returns ``keep`` columns plus ``part`` and ``outline`` (a struct of
    ``outline_type``): one row for each part of a page's outline, from 0 on.
    Select and filter pages *before* this stage: filters do not pass through
    Python code.  List pages are dealt out by their id, others are parsed
    where they are read; the setting
    ``riftstats.parse.partitions`` deals them out over that many tasks first,
    which pays off when an archive has fewer splits than the cluster has cores.
    """
    out_schema = StructType(
        [pages.schema[c] for c in keep]
        + _parse_datatype_string(f"part: int, outline: {outline_type}").fields
    )
    arrow_schema = to_arrow_schema(out_schema)
    keep = tuple(keep)

    def run(batches):
        tags, rows, size = {}, [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page = {c: batch.column(c)[i].as_py() for c in keep}
                for part, found in enumerate(outline(page_pieces(batch.column("body")[i]), tags)):
                    rows.append(page | {"part": part, "outline": found})
                    size += max(1, len(found.get("rows", ())))
                    if size >= PAGES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    pages = pages.select(*keep, "body")
    spread = pages.sparkSession.conf.get(SPREAD_SETTING, None)
    if spread:
        pages = pages.repartition(int(spread))
    elif outline_type == GRID_TYPE:
        # A few list pages can hold most of the text, in one split of the archive.
        pages = pages.repartition("page_id")
    return pages.mapInArrow(run, out_schema)


# ---------------------------------------------------------------------------
# Outline functions (structure only)

CELL_TYPE = (
    "struct<nodes: string, joined: string, klass: string, link_href: string, "
    "link_text: string, link_nodes: string, has_link: boolean, span_joined: string, has_span: boolean>"
)
ROW_TYPE = f"struct<pos: int, ths: array<string>, cells: array<{CELL_TYPE}>>"
GRID_TYPE = f"struct<found: boolean, header: array<string>, rows: array<{ROW_TYPE}>>"


def _cell(td: Node) -> dict:
    link, span = td.find("a"), td.find("span")
    return {
        "nodes": td.text_nodes(),
        "joined": td.text().strip(),
        "klass": td.attrs.get("class"),
        "link_href": link.attrs.get("href") if link is not None else None,
        "link_text": link.text().strip() if link is not None else None,
        "link_nodes": link.text_nodes() if link is not None else None,
        "has_link": link is not None,
        "span_joined": span.text().strip() if span is not None else None,
        "has_span": span is not None,
    }


#: The first ``table.table_list.playerslist.tablesaw.trhover`` as rows of cells.
stats_table_outline = table_parts("table_list", "playerslist", "tablesaw", "trhover")
#: The first ``table.table_list`` as rows of cells.
match_table_outline = table_parts("table_list")


INDEX_TYPE = (
    "struct<season_onclicks: array<string>, "
    "filter_tables: array<struct<hrefs: array<string>, role_vals: array<string>>>>"
)


@whole_page
def index_outline(root: Node) -> dict:
    """Season links (their ``onclick``) and the ``table.region_filter`` tables."""
    onclicks = []
    for li in root.find_all("li", "season-link"):
        for a in li.find_all("a"):
            onclicks.append(a.attrs.get("onclick"))
    tables = []
    for t in root.find_all("table", "region_filter"):
        links = t.find_all("a")
        tables.append({
            "hrefs": [a.attrs.get("href") for a in links if "href" in a.attrs],
            "role_vals": [a.attrs["role-val"] for a in links if "role-val" in a.attrs],
        })
    return {"season_onclicks": onclicks, "filter_tables": tables}


SUMMARY_TYPE = "struct<has_div: boolean, has_h1: boolean, h1: string>"


@whole_page
def summary_outline(root: Node) -> dict:
    """Text of the first ``h1`` in the first ``div.col-4.col-sm-2.text-center``."""
    div = root.find("div", "col-4", "col-sm-2", "text-center")
    h1 = div.find("h1") if div is not None else None
    return {
        "has_div": div is not None,
        "has_h1": h1 is not None,
        "h1": h1.text().strip() if h1 is not None else None,
    }


SIDE_TYPE = (
    "struct<pos: int, header: string, team: string, outside_link_text: string, "
    "has_stats: boolean, boxes: array<struct<alt: string, text: string>>, "
    "xlight_alts: array<string>, xs_alts: array<string>, "
    "draft_rows: array<struct<label: string, alts: array<string>>>>"
)
PLAYER_LINE_TYPE = (
    "struct<pos: int, n_td: int, has_champ: boolean, champ_title: string, "
    "has_player: boolean, player_text: string, player_href: string, "
    "kda_text: string, cs_text: string>"
)
GAME_TYPE = (
    f"struct<sides: array<{SIDE_TYPE}>, player_tables: array<array<{PLAYER_LINE_TYPE}>>, "
    "player_hrefs: array<string>>"
)


def text_outside(node: Node, excluded: Node | None) -> str:
    """Joined text of ``node`` leaving out everything inside ``excluded``."""
    if excluded is None:
        return node.text()
    texts = node.page.texts
    return "".join(texts[node.text_at : excluded.text_at] + texts[excluded.text_end : node.text_end])


def _side(pos: int, block: Node) -> dict:
    header, side = None, None
    for n in block.iter():
        if n.tag == "div" and ("blue-line-header" in n.classes or "red-line-header" in n.classes):
            header = n
            break
    if header is not None:
        side = "blue" if "blue-line-header" in header.classes else "red"
    team, outside = None, None
    if header is not None:
        link = header.find("a")
        team = link.text().strip() if link is not None else None
        outside = text_outside(header, link)
    stats = None
    for n in block.find_all("div", "row"):
        if "min-height" in (n.attrs.get("style") or ""):
            stats = n
            break
    boxes, xlight, xs = [], [], []
    if stats is not None:
        for span in stats.find_all("span", "score-box"):
            img = span.find("img")
            boxes.append({"alt": img.attrs.get("alt", "") if img is not None else "",
                          "text": span.text()})
        xlight = [img.attrs.get("alt", "") for img in stats.find_all("img", "champion_icon_Xlight")]
        xs = [img.attrs.get("alt") for img in stats.find_all("img", "champion_icon_XS")]
    draft = []
    for row in block.find_all("div", "row"):
        label = row.find("div", "col-2")
        if label is None:
            continue
        alts, seen = [], set()
        for col in row.find_all("div", "col-10"):
            for img in col.find_all("img"):
                if id(img) not in seen:
                    seen.add(id(img))
                    alts.append((img.attrs.get("alt") or "").strip())
        draft.append({"label": label.text().strip(), "alts": alts})
    return {
        "pos": pos, "header": side, "team": team, "outside_link_text": outside,
        "has_stats": stats is not None, "boxes": boxes, "xlight_alts": xlight, "xs_alts": xs,
        "draft_rows": draft,
    }


def _player_line(pos: int, tr: Node) -> dict:
    tds = tr.find_all("td")
    champ = player = None
    if tds:
        for a in tds[0].find_all("a"):
            href = a.attrs.get("href") or ""
            if champ is None and "champion-stats" in href:
                champ = a
            if player is None and "player-stats" in href:
                player = a
    return {
        "pos": pos,
        "n_td": len(tds),
        "has_champ": champ is not None,
        "champ_title": champ.attrs.get("title", "") if champ is not None else None,
        "has_player": player is not None,
        "player_text": player.text().strip() if player is not None else None,
        "player_href": player.attrs.get("href", "") if player is not None else None,
        "kda_text": tds[-2].text_nodes() if len(tds) >= 2 else None,
        "cs_text": tds[-1].text_nodes() if tds else None,
    }


@whole_page
def game_outline(root: Node) -> dict:
    """Side blocks, the ``playersInfosLine`` tables and player links of a game page."""
    sides = []
    pos = 0
    for rb in root.find_all("div", "row", "rowbreak"):
        for child in rb.find_all("div", "col-12", "col-sm-6"):
            if child.parent is rb:
                sides.append(_side(pos, child))
                pos += 1
    tables = [
        [_player_line(i, tr) for i, tr in enumerate(t.find_all("tr"))]
        for t in root.find_all("table", "playersInfosLine")
    ]
    hrefs = [a.attrs.get("href") for a in root.find_all("a") if "player-stats" in (a.attrs.get("href") or "")]
    return {"sides": sides, "player_tables": tables, "player_hrefs": hrefs}
