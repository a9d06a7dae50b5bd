import datetime as dt
import json
import os

from pyspark.sql import functions as F

from evmarket.operators import cleaning
from evmarket.plans import report
from evmarket.sources.tables import Folder
from tests.fixtures import EXAMPLE_FLEET, EXAMPLE_SALES, EXAMPLE_STATIONS, aliases_df, fleet_df, sales_df, stations_df


def inputs(spark, fleet_rows, sales_rows, station_rows):
    fleet = cleaning.prepare_fleet(fleet_df(spark, fleet_rows))
    sales = cleaning.prepare_sales(sales_df(spark, sales_rows))
    stations = cleaning.prepare_stations(stations_df(spark, station_rows), aliases_df(spark))
    return fleet, sales, stations


def test_kpis_of_example(spark):
    k = report.kpi_frame(*inputs(spark, EXAMPLE_FLEET, EXAMPLE_SALES, EXAMPLE_STATIONS), series="S").collect()
    assert len(k) == 1
    assert k[0].asDict() == {
        "total_units": 600, "total_models": 3, "total_manufacturers": 2, "top_manufacturer": "BrandX",
        "top_manufacturer_units": 400, "top_manufacturer_share": 66.67, "top_model": "C", "top_model_units": 300,
        "growth_cagr": 100.0, "best_month": "fevereiro", "best_month_units": 50, "br_station_count": 3,
        "recommended_state": "Sao Paulo",
    }


def test_kpis_of_empty_inputs(spark):
    k = report.kpi_frame(*inputs(spark, [], [], []), series="S").collect()
    assert len(k) == 1
    assert k[0].asDict() == {
        "total_units": 0, "total_models": 0, "total_manufacturers": 0, "top_manufacturer": "Sem dados",
        "top_manufacturer_units": 0, "top_manufacturer_share": 0.0, "top_model": "Sem dados", "top_model_units": 0,
        "growth_cagr": 0.0, "best_month": "janeiro", "best_month_units": 0, "br_station_count": 0,
        "recommended_state": "Sem dados",
    }


def test_chart_series_of_example(spark):
    charts = report.chart_frame(*inputs(spark, EXAMPLE_FLEET, EXAMPLE_SALES, EXAMPLE_STATIONS), series="S").collect()
    by = {}
    for r in charts:
        by.setdefault(r.chart, []).append((r.position, r.label, r.value, r.fast_dc_rate))
    assert sorted(by["yearly_sales"]) == [(1, "2023", 30.0, None), (2, "2024", 60.0, None)]
    assert sorted(by["yoy_growth"]) == [(1, "2023", None, None), (2, "2024", 100.0, None)]
    assert sorted(by["state_stations"]) == [(1, "Sao Paulo", 2.0, 50.0), (2, "Rio de Janeiro", 1.0, 100.0)]
    assert sorted(by["manufacturer_share"]) == [(1, "BrandX", 400.0, None), (2, "BrandY", 200.0, None)]


def write_inputs(spark, root):
    fleet_df(spark, EXAMPLE_FLEET).write.parquet(os.path.join(root, "fleet_models.parquet"))
    sales_df(spark, [("BR-ALL-all-0000000",) + r[1:] for r in EXAMPLE_SALES]).write.parquet(os.path.join(root, "sales_monitor.parquet"))
    stations_df(spark, EXAMPLE_STATIONS).write.parquet(os.path.join(root, "charging_stations.parquet"))
    aliases_df(spark).write.parquet(os.path.join(root, "state_aliases.parquet"))


def test_market_report_job(spark, tmp_dir):
    root, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    write_inputs(spark, root)
    stamp = dt.datetime(2025, 1, 1, 12, 0, 0)
    for _ in range(2):
        written = {r.output: r.rows for r in report.market_report(spark, [os.path.join(tmp_dir, "missing"), root], out, generated_at=stamp).collect()}
        assert written == {"report": 1, "snapshot_fleet_models": 3, "snapshot_sales_monitor": 2, "snapshot_charging_stations": 4}
    files = [f for f in os.listdir(os.path.join(out, "report")) if f.endswith(".json")]
    assert len(files) == 1
    doc = json.loads(open(os.path.join(out, "report", files[0])).read())
    assert doc["kpis"]["recommended_state"] == "Sao Paulo"
    assert doc["kpis"]["total_units"] == 600
    assert doc["charts"]["yearly_sales"] == {"labels": ["2023", "2024"], "values": [30.0, 60.0]}
    assert doc["charts"]["yoy_growth"]["values"] == [None, 100.0]
    assert "Sao Paulo" in doc["charts"]["state_stations"]["labels"]
    assert [m["modelo"] for m in doc["tables"]["top_models"]] == ["C", "B", "A"]
    assert len(doc["insights"]) == 5 and len(doc["recommendations"]) == 4
    assert doc["meta"]["generated_at"].startswith("2025-01-01T12:00:00")
    assert {s["table"] for s in doc["meta"]["source_files"]} == {"fleet_models", "sales_monitor", "charging_stations", "state_aliases"}


def test_market_report_fails_on_missing_column(spark, tmp_dir):
    import pytest

    from evmarket.sources.tables import MissingColumnError

    root = os.path.join(tmp_dir, "in")
    write_inputs(spark, root)
    stations_df(spark, EXAMPLE_STATIONS).drop("is_fast_dc").write.mode("overwrite").parquet(os.path.join(root, "charging_stations.parquet"))
    with pytest.raises(MissingColumnError, match="is_fast_dc"):
        report.market_report(spark, root, os.path.join(tmp_dir, "out"))


def test_undefined_growth_stays_null(spark):
    # Made-up totals that end below zero, so no compound rate exists.
    sales = [("S", "2022", "", "", "100"), ("S", "2023", "", "", "50"), ("S", "2024", "", "", "-10")]
    tables = inputs(spark, EXAMPLE_FLEET, sales, EXAMPLE_STATIONS)
    facts = report.narrative_facts(report.kpi_frame(*tables, series="S"), *tables[:2], series="S")
    [row] = facts.select("growth_cagr", report.narrative_lines().alias("lines")).collect()
    assert row.growth_cagr is None
    [growth] = [line for line in row.lines if (line.kind, line.position) == ("insight", 4)]
    assert growth.figures == ["100", "-10", "n/a"] and "rate of n/a" in growth.text


def test_narrative_of_empty_and_example_inputs(spark):
    figures = []
    for rows in (([], [], []), (EXAMPLE_FLEET, EXAMPLE_SALES, EXAMPLE_STATIONS)):
        tables = inputs(spark, *rows)
        facts = report.narrative_facts(report.kpi_frame(*tables, series="S"), *tables[:2], series="S")
        lines = facts.select(F.inline(report.narrative_lines())).collect()
        assert len(lines) == 10 and all(figure in line.text for line in lines for figure in line.figures)
        figures.append([line.figures for line in lines if line.kind == "insight"])
    assert figures[0] == [["0", "0", "0"], ["Sem dados", "0.0%", "0"], ["0.0%"], ["0", "0", "0.0%"], ["0", "Sem dados"]]
    assert figures[1] == [["600", "3", "2"], ["BrandX", "66.67%", "400"], ["100.0%"], ["30", "60", "100.0%"], ["3", "Sao Paulo"]]


def read_report(out):
    [name] = [f for f in os.listdir(os.path.join(out, "report")) if f.endswith(".json")]
    with open(os.path.join(out, "report", name)) as file:
        return json.load(file)


def test_csv_inputs_in_nested_folders_give_the_same_report(spark, tmp_dir):
    root, downloads = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "downloads")
    write_inputs(spark, root)
    for i, name in enumerate(("fleet_models", "sales_monitor", "charging_stations", "state_aliases")):
        table = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        table.select(*(F.col(c).cast("string") for c in table.columns)).write.option("header", True).option("escape", '"').csv(
            os.path.join(downloads, "2025", str(i), f"{name}.csv"))
    docs = []
    for folder in (root, downloads):
        out = os.path.join(tmp_dir, "out-" + os.path.basename(folder))
        roots = [os.path.join(tmp_dir, "missing"), Folder(folder, subfolders=True)]
        report.market_report(spark, roots, out, generated_at=dt.datetime(2025, 1, 1))
        docs.append(read_report(out))
    origins = [doc.pop("meta")["dataset_origin"] for doc in docs]
    assert origins == [root, downloads]
    assert docs[0] == docs[1]
    assert "hold 100.0%" in docs[0]["insights"][2]
    assert "from 30 to 60 units" in docs[0]["insights"][3]
