import os

import pytest
from pyspark.sql import functions as F

from evmarket.operators import profiling
from evmarket.plans import exports
from evmarket.sources import tables as src
from tests.fixtures import EXAMPLE_FLEET, EXAMPLE_STATIONS, aliases_df, fleet_df, sales_df, station, stations_df
from tests.test_report import write_inputs


def test_table_profile_counts_tokens_as_null(spark):
    df = spark.createDataFrame([("a", 1.0, ["x"]), ("NA", None, []), ("", 2.0, None), (" NA", 3.0, ["y"])], "s string, d double, l array<string>")
    rows = {r.column: (r.position, r.data_type, r.non_null, r.rows) for r in profiling.table_profile("t", df).collect()}
    assert rows == {"s": (1, "string", 2, 4), "d": (2, "double", 3, 4), "l": (3, "array<string>", 3, 4)}


def test_input_validation_counts(spark):
    fleet = fleet_df(spark, [("A", "B", "10", "1,5%"), ("A", "B", "x", "1.234,5"), ("A", "B", None, "NA")])
    sales = sales_df(spark, [("S", "2023.0", "1", "-", "3"), ("S", "total", None, "2", ""), ("S", "", "n/d", "NA", None)])
    stations = stations_df(spark, [station("1", "c", "BR", "SP", "50 kW", "1"), station("2", "c", "BR", "SP", "NaN", "1"), station("3", "c", "BR", "SP", "7,4", "1")])
    got = {(r.table, r.column): (r.rows, r.missing, r.invalid) for r in profiling.input_validation(fleet, sales, stations).collect()}
    assert got[("fleet_models", "Quantidade")] == (3, 1, 1)
    assert got[("fleet_models", "MarketShare")] == (3, 1, 1)
    assert got[("sales_monitor", "ano")] == (3, 1, 1)
    assert got[("sales_monitor", "janeiro")] == (3, 1, 1)
    assert got[("sales_monitor", "fevereiro")] == (3, 1, 1)
    assert got[("sales_monitor", "Total")] == (3, 2, 0)
    assert got[("charging_stations", "power_kw")] == (3, 1, 2)


def test_required_columns(spark):
    df = stations_df(spark, EXAMPLE_STATIONS).drop("city", "power_kw")
    with pytest.raises(src.MissingColumnError, match="city, power_kw"):
        src.csv_scan_columns(df)
    kept = src.csv_scan_columns(stations_df(spark, EXAMPLE_STATIONS).select("is_fast_dc", "power_kw", "state_province", "country_code", "city", "id", "name"))
    assert kept.columns == list(src.STATION_COLUMNS)


def test_first_source_fallback(spark, tmp_dir):
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    fleet_df(spark, EXAMPLE_FLEET).write.parquet(os.path.join(b, "fleet_models.parquet"))
    df, origin = src.first_source(spark, [a, b], "fleet_models")
    assert origin == b and df.count() == 3
    with pytest.raises(FileNotFoundError, match="sales_monitor"):
        src.first_source(spark, [a, b], "sales_monitor")


def test_export_models_csv_file(spark, tmp_dir):
    root, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    write_inputs(spark, root)
    back = exports.export_models_csv(spark, root, n=2, out_dir=out)
    assert [tuple(r) for r in back.orderBy("position").collect()] == [(1, "C", "BrandX", 300, 30.0), (2, "B", "BrandY", 200, 20.0)]
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0]), encoding="utf-8").read().splitlines()
    assert lines == ["Modelo;Fabricante;Quantidade;Market Share (%)", "C;BrandX;300;30.0", "B;BrandY;200;20.0"]


def test_export_states_json_array(spark, tmp_dir):
    root, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    write_inputs(spark, root)
    back = exports.export_states_json(spark, root, threshold=60, as_array=True, out_dir=out)
    assert [(r.position, r.estado) for r in back.collect()] == [(1, "Rio de Janeiro")]
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert text.strip().startswith('[{"estado":"Rio de Janeiro"')
