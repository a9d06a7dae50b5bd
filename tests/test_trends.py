import pytest

from evmarket.operators import cleaning, trends
from tests.fixtures import EXAMPLE_SALES, sales_df


def prepared(spark, rows, columns=("series", "ano", "janeiro", "fevereiro", "Total")):
    return cleaning.prepare_sales(sales_df(spark, rows, columns))


def test_example_trends(spark):
    sales = prepared(spark, EXAMPLE_SALES)
    yearly = trends.yearly_sales(sales)
    assert [tuple(r) for r in yearly.orderBy("position").collect()] == [("S", 1, 2023, 30), ("S", 2, 2024, 60)]
    assert [r.yoy_pct for r in trends.yoy_growth(yearly).orderBy("position").collect()] == [None, 100.0]
    assert trends.sales_cagr(yearly).collect()[0].cagr_pct == 100.0
    season = trends.monthly_seasonality(sales).orderBy("month_no").collect()
    assert [(r.month, r.units) for r in season] == [("janeiro", 40), ("fevereiro", 50)]
    assert tuple(trends.best_month(trends.monthly_seasonality(sales)).collect()[0]) == ("S", "fevereiro", 50)


def test_years_and_totals(spark):
    rows = [("S", "2023.0", "10", None, None), ("S", "x", "1", "1", "2"), ("S", "2024", None, None, None),
            ("S", "2025", "1", "2", "99"), ("S", " ", "1", "1", "1"), ("S", "total", "1", "1", "1")]
    got = [tuple(r) for r in prepared(spark, rows).orderBy("year").collect()]
    assert got == [("S", 2023, 10.0, None, 10.0), ("S", 2024, None, None, 0.0), ("S", 2025, 1.0, 2.0, 99.0)]


def test_two_totals_rejected(spark):
    df = sales_df(spark, [("S", "2023", "1", "2", "3")], ("series", "ano", "janeiro", "total", "Total"))
    with pytest.raises(ValueError):
        cleaning.prepare_sales(df)


def test_yoy_by_position(spark):
    rows = [("S", str(2000 + i), str(u), "0", str(u)) for i, u in enumerate([10, 0, 5, 10])]
    yoy = trends.yoy_growth(trends.yearly_sales(prepared(spark, rows))).orderBy("position").collect()
    assert [r.yoy_pct for r in yoy] == [None, -100.0, None, 100.0]


@pytest.mark.parametrize("units,cagr", [([5], 0.0), ([0, 9], 0.0), ([100, 7, 400], 100.0), ([117] + [1] * 12 + [126087], 71.11)])
def test_cagr_cases(spark, units, cagr):
    rows = [("S", str(1990 + 3 * i), str(u), "0", str(u)) for i, u in enumerate(units)]
    assert trends.sales_cagr(trends.yearly_sales(prepared(spark, rows))).collect()[0].cagr_pct == cagr


def test_best_month_tie_and_all_null(spark):
    cols = ("series", "ano", "janeiro", "fevereiro", "marco")
    sales = cleaning.prepare_sales(sales_df(spark, [("S", "2020", "5", "9", "9"), ("T", "2020", None, None, None)], cols))
    got = {r.series: (r.best_month, r.best_month_units) for r in trends.best_month(trends.monthly_seasonality(sales)).collect()}
    assert got == {"S": ("fevereiro", 9), "T": ("janeiro", 0)}


def test_drop_last_period(spark):
    rows = [("S", "2023", "1", "1", "2"), ("S", "2024", "1", "1", "2"), ("S", "2024", "1", "1", "3"), ("T", "2024", "1", "1", "1")]
    got = [(r.series, r.year) for r in trends.drop_last_period(prepared(spark, rows)).collect()]
    assert got == [("S", 2023)]


def test_unpivot_keeps_nulls(spark):
    sales = prepared(spark, [("S", "2023", None, "2", "2")])
    got = [(r.month_no, r.units) for r in trends.sales_unpivot(sales).orderBy("month_no").collect()]
    assert got == [(1, None), (2, 2.0)]


def test_growth_summary(spark):
    rows = [("S", "2023", "10", "20", "30"), ("S", "2024", "30", "30", "60"), ("S", "2025", "1", "0", None)]
    r = trends.series_growth_summary(prepared(spark, rows)).collect()[0]
    assert (r.first_year, r.last_year, r.periods, r.first_units, r.last_units, r.last_yoy_pct, r.best_month) == (
        2023, 2025, 3, 30, 1, round((1 - 60) / 60 * 100, 2), "fevereiro")


def test_powertrain_split_by_region_code(spark):
    rows = [
        ("BR-SP-bev-1", "2024", "10", "20", None),     # total backfilled from the months: 30
        ("BR-SP-bev-2", "2024", "5", "5", "12"),       # the given total wins over the months
        ("BR-SP-PHEV-3", "2024", "1", "1", "2"),       # powertrain compared in lower case
        ("BR-SP-bev-1", "2025", None, None, None),     # nothing sold: 0
        ("BR-ALL-all-0", "2024", "99", "99", "198"),   # national series: left out
        ("BR-RJ", "2024", "1", "1", "2"),              # no powertrain part: left out
        ("BR-RJ-hev-4", "x", "1", "1", "2"),           # invalid year: dropped by the cleaning
    ]
    got = trends.powertrain_split(prepared(spark, rows))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("SP", 2024, "bev", 42.0, 2), ("SP", 2024, "phev", 2.0, 1), ("SP", 2025, "bev", 0.0, 1),
    ]


def test_a_year_given_twice_counts_once(spark):
    rows = [("BR-SP-bev-1", 2024, 10.0), ("BR-SP-bev-1", 2024, 10.0), ("BR-SP-bev-1", 2024, 12.0), ("plain", 2024, 5.0)]
    prepared = spark.createDataFrame(rows, "series string, year int, total double")
    assert [tuple(r) for r in trends.powertrain_split(prepared).collect()] == [("SP", 2024, "bev", 12.0, 1)]


def test_year_end_projection(spark):
    names = ("series", "ano", *trends.MONTHS, "Total")
    full, part = ["10"] * 12, ["20"] * 8 + [None] * 4
    rows = [
        ("A", "2024", *full, None), ("A", "2025", *part, None),
        ("A", "2025", "15", *[None] * 11, None), ("A", "2025", *part, "999"),  # an older version and a repeat
        ("B", "2023", *full, None), ("B", "2025", *part, None),  # the year before is missing
        ("C", "2025", *full, None),
        ("D", "2024", *["0"] * 12, None), ("D", "2025", *part, None),
        ("E", "2025", *[None] * 12, None),
    ]
    got = {r.series: tuple(r)[1:] for r in trends.year_end_projection(prepared(spark, rows, names)).collect()}
    assert got == {
        "A": (2025, 8, 160.0, 2.0, 240.0), "B": (2025, 8, 160.0, None, None), "C": (2025, 12, 120.0, None, 120.0),
        "D": (2025, 8, 160.0, None, None), "E": (2025, 0, 0.0, None, None),
    }
    assert trends.year_end_projection(prepared(spark, [], names)).count() == 0
