"""Records from stored snapshots of a scrolled web grid.

A grid row is an element (by default a ``div`` whose ``role`` is exactly ``row`` and whose class
list contains ``row``); its cells are descendant elements whose class list contains
``pivotTableCellWrap``. A cell's text is its text pieces, entity-decoded and stripped, joined
with nothing between. Snapshots are parsed on the executors with the standard library's
HTML tokenizer, in Arrow batches; Spark ships the snapshots and de-duplicates the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_SCHEMA = "snapshot_id bigint, row_no int, row_html string, cells array<string>"
FLEET_FIELDS = ("modelo", "fabricante", "quantidade", "marketshare")
CSV_HEADERS = ("Modelo", "Fabricante", "Quantidade", "MarketShare")


@dataclass(frozen=True)
class GridSelector:
    """Which elements are grid rows and cells."""

    row_tag: str = "div"
    row_role: str | None = "row"
    row_class: str | None = "row"
    cell_tag: str = "div"
    cell_class: str = "pivotTableCellWrap"


DEFAULT_SELECTOR = GridSelector()


def _classes(attrs: dict) -> list[str]:
    return (attrs.get("class") or "").split()


class _GridParser(HTMLParser):
    def __init__(self, html: str, selector: GridSelector):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.sel = selector
        self.line_starts = [0]
        for i, ch in enumerate(html):
            if ch == "\n":
                self.line_starts.append(i + 1)
        self.stack: list[tuple[str, dict | None, dict | None]] = []  # (tag, row, cell)
        self.rows: list[dict] = []
        self.text: list[str] = []  # since the last tag; the tokenizer may cut a text into several parts

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _is_row(self, tag: str, attrs: dict) -> bool:
        s = self.sel
        if tag != s.row_tag:
            return False
        if s.row_role is not None and attrs.get("role") != s.row_role:
            return False
        return s.row_class is None or s.row_class in _classes(attrs)

    def handle_starttag(self, tag, attrs):
        self._end_text()
        a = dict(attrs)
        row = cell = None
        if self._is_row(tag, a):
            row = {"start": self._offset(), "end": None, "cells": []}
            self.rows.append(row)
        if tag == self.sel.cell_tag and self.sel.cell_class in _classes(a):
            open_rows = [r for _, r, _ in self.stack if r is not None]
            if open_rows:
                cell = {"pieces": []}
                for r in open_rows:
                    r["cells"].append(cell)
        if tag in (self.sel.row_tag, self.sel.cell_tag):
            self.stack.append((tag, row, cell))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in (self.sel.row_tag, self.sel.cell_tag):
            self._close(tag, self._offset() + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag):
        self._end_text()
        if tag not in (self.sel.row_tag, self.sel.cell_tag):
            return
        start = self._offset()
        close = self.html.find(">", start)
        self._close(tag, (close + 1) if close >= 0 else len(self.html))

    def _close(self, tag: str, end: int) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _, row, _ in self.stack[i:]:
                    if row is not None and row["end"] is None:
                        row["end"] = end
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._end_text()

    def _end_text(self) -> None:
        piece = "".join(self.text).strip()
        self.text.clear()
        if not piece:
            return
        for _, _, cell in self.stack:
            if cell is not None:
                cell["pieces"].append(piece)


def parse_grid(html: str, selector: GridSelector = DEFAULT_SELECTOR) -> list[tuple[str, list[str]]]:
    """(row markup, cell texts) of every grid row of one document, in document order."""
    parser = _GridParser(html, selector)
    parser.feed(html)
    parser.close()
    parser._end_text()
    out = []
    for row in parser.rows:
        end = row["end"] if row["end"] is not None else len(html)
        out.append((html[row["start"]:end], ["".join(c["pieces"]) for c in row["cells"]]))
    return out


def _extract_batches(batches: Iterator[pd.DataFrame], selector: GridSelector) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, nos, markups, cells = [], [], [], []
        for snapshot_id, html in zip(batch["snapshot_id"], batch["html"]):
            if html is None:
                continue
            for i, (markup, texts) in enumerate(parse_grid(html, selector), start=1):
                ids.append(snapshot_id)
                nos.append(i)
                markups.append(markup)
                cells.append(texts)
        yield pd.DataFrame({"snapshot_id": ids, "row_no": nos, "row_html": markups, "cells": cells})


def grid_rows(snapshots: DataFrame, selector: GridSelector = DEFAULT_SELECTOR, id_col: str = "snapshot_id", html_col: str = "html") -> DataFrame:
    """(snapshot_id, row_no, row_html, cells) of every grid row of every snapshot."""
    source = snapshots.select(F.col(id_col).cast("long").alias("snapshot_id"), F.col(html_col).alias("html"))
    return source.mapInPandas(lambda it: _extract_batches(it, selector), ROW_SCHEMA)


def fleet_records(rows: DataFrame) -> DataFrame:
    """Rows with at least four cells, the first four named as fleet fields."""
    return rows.filter(F.size("cells") >= 4).select(
        *[c for c in rows.columns if c not in ("cells", "row_html")],
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(FLEET_FIELDS)],
    )


def distinct_markup(rows: DataFrame) -> DataFrame:
    """(row_html, cells, n_snapshots): each distinct row markup once over all snapshots."""
    return rows.groupBy("row_html").agg(
        F.size(F.first("cells")).cast("int").alias("cells"),
        F.countDistinct("snapshot_id").alias("n_snapshots"),
    )


def distinct_fleet_rows(rows: DataFrame) -> DataFrame:
    """One fleet record (CSV headers) per distinct row markup having at least four cells."""
    unique = rows.filter(F.size("cells") >= 4).groupBy("row_html").agg(F.first("cells").alias("cells"))
    return unique.select(*[F.get(F.col("cells"), i).alias(h) for i, h in enumerate(CSV_HEADERS)])
