"""Sales forecasts: what may inform them, and their error on held-back months."""

import pytest

from evmarket.operators import forecast
from evmarket.plans import sales
from tests.helpers import data_dir

SCHEMA = "series string, year int, m1 double, m2 double, total double"


def months(spark, rows):
    return {(r.series, r.year, r.month_no): r.units for r in forecast.next_year_months(spark.createDataFrame(rows, SCHEMA)).collect()}


ROWS = [("a", 2021, 10.0, 30.0, 40.0), ("a", 2022, 20.0, 60.0, 80.0), ("a", 2023, 1.0, None, 1.0),
        ("b", 2022, None, None, 24.0), ("b", 2024, 5.0, None, 5.0), ("c", 2024, 7.0, 7.0, 14.0),
        ("d", 2020, 0.0, -3.0, 0.0), ("d", 2021, None, 4.0, 4.0)]


def test_growth_and_season_carry_on(spark):
    found = months(spark, ROWS)
    # Both changes known, that of "a" and the shared one, double the year before.
    assert found["a", 2023, 1] == pytest.approx(40.0) and found["a", 2023, 2] == pytest.approx(120.0)
    # Without months, a year's total is spread evenly; two years ahead double it twice.
    assert found["b", 2024, 1] == pytest.approx(8.0)
    assert {key[0] for key in found} == {"a", "b", "d"} and len(found) == 6
    assert all(units is not None and 0 <= units < 1e9 for units in found.values())


def test_latest_years_and_repeated_rows_change_nothing(spark):
    changed = [(*r[:2], 999.0, 1.0, 5.0) if r[:2] in {("a", 2023), ("b", 2024), ("d", 2021)} else r for r in ROWS]
    assert months(spark, changed + ROWS[:2]) == months(spark, ROWS)


def test_error_beside_repeating_the_year_before(spark, tmp_dir):
    sales.sales_forecast(spark, data_dir("sf0.01"), f"{tmp_dir}/error").count()
    [error] = spark.read.parquet(f"{tmp_dir}/error").collect()
    assert error.months > 300
    assert error.ratio <= 0.7


def test_error_counts_months_of_both_years_without_broadcasting_the_sales(spark):
    guess = spark.createDataFrame([("a", 2023, 1, 4.0), ("a", 2023, 2, 9.0), ("b", 2024, 1, 1.0)],
                                  "series string, year int, month_no int, units double")
    error = forecast.forecast_error(guess, spark.createDataFrame(ROWS, SCHEMA))
    # Only the first month of "a" is reported in 2023 and 2022; "b" has no year before 2024.
    assert [tuple(r) for r in error.collect()] == [(1, 3.0, 19.0, pytest.approx(3 / 19))]
    assert "BroadcastHashJoin" not in error._jdf.queryExecution().executedPlan().toString()
