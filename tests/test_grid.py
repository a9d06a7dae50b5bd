from evmarket.sources import html_grid
from evmarket.sources.html_grid import parse_grid


def row(cells, extra=""):
    inner = "".join(f'<div class="pivotTableCellWrap">{c}</div>' for c in cells)
    return f'<div role="row" class="row{extra}">{inner}</div>'


def test_cells_text_pieces_and_entities():
    html = '<div role="row" class="row odd"><div class="pivotTableCellWrap"><span>LA</span> <b> É</b></div>' \
           '<div class="cell"><div class="pivotTableCellWrap cellNum">  A &amp; B </div></div>' \
           '<div class="pivotTableCellWrap">\n  <span>1.</span> <b>414</b>\n</div>' \
           '<div class="pivotTableCellWrap">0,35%</div></div>'
    [(markup, cells)] = parse_grid(html)
    assert markup == html
    assert cells == ["LAÉ", "A & B", "1.414", "0,35%"]


def test_row_selection():
    html = (
        '<div role="columnheader" class="row header">' + "".join(f'<div class="pivotTableCellWrap">{h}</div>' for h in "ABCD") + "</div>"
        + row(list("abcd"))
        + '<div role="rowheader" class="row">' + "".join(f'<div class="pivotTableCellWrap">{h}</div>' for h in "wxyz") + "</div>"
        + '<div role="row" class="rows">' + "".join(f'<div class="pivotTableCellWrap">{h}</div>' for h in "pqrs") + "</div>"
        + row(list("efg"), " selected")
    )
    got = [cells for _, cells in parse_grid(html)]
    assert got == [list("abcd"), list("efg")]


def test_extract_and_deduplicate(spark):
    a, b, c, d = row(["M1", "F1", "10", "1%"]), row(["M2", "F2", "20", "2%", "extra"]), row(["M3", "F3", "30"]), row(["M1", "F1", "10", "1%"], " odd")
    snaps = spark.createDataFrame([(1, a + b + c), (2, b + c + d), (3, a + a)], "snapshot_id long, html string")
    rows = html_grid.grid_rows(snaps)
    records = {(r.snapshot_id, r.row_no): (r.modelo, r.fabricante, r.quantidade, r.marketshare) for r in html_grid.fleet_records(rows).collect()}
    assert records[(1, 1)] == ("M1", "F1", "10", "1%")
    assert records[(1, 2)] == ("M2", "F2", "20", "2%")
    assert (1, 3) not in records and records[(2, 3)] == ("M1", "F1", "10", "1%")
    distinct = {r.row_html: (r.cells, r.n_snapshots) for r in html_grid.distinct_markup(rows).collect()}
    assert distinct == {a: (4, 2), b: (5, 2), c: (3, 2), d: (4, 1)}
    fleet = sorted(tuple(r) for r in html_grid.distinct_fleet_rows(rows).collect())
    assert fleet == [("M1", "F1", "10", "1%"), ("M1", "F1", "10", "1%"), ("M2", "F2", "20", "2%")]


def test_menu_selector():
    html = '<ul><li class="item"><span>Home</span></li><li class="item">About</li></ul>'
    sel = html_grid.GridSelector(row_tag="ul", row_role=None, row_class=None, cell_tag="li", cell_class="item")
    assert [cells for _, cells in parse_grid(html, sel)] == [["Home", "About"]]


def test_a_row_is_not_its_own_cell_and_a_bare_sign_keeps_its_blanks():
    cells = "".join(f'<div class="pivotTableCellWrap">{c}</div>' for c in ("a < b", "c", "d"))
    [(_, found)] = parse_grid(f'<div role="row" class="row pivotTableCellWrap">{cells}</div>')
    assert found == ["a < b", "c", "d"]
