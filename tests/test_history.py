"""Station intervals, yearly rankings, growth beside sales, listing changes and delivered inputs."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from evmarket.operators import geography, market
from evmarket.plans import inputs
from evmarket.sources import tables as src
from evmarket.sources.sinks import write_csv
from tests.fixtures import fleet_df, station, stations_df


def versions(seed, n):
    """Stations that change back and forth, with repeated, late and clashing versions."""
    draw = random.Random(seed)
    rows = [station(draw.choice(["1", "2", "3", "4", None]), draw.choice(["a", "b"]), draw.choice(["BR", "br", "US", None]),
                    draw.choice(["SP", "RJ", "Sao Paulo"]), draw.choice(["7", "50"]), draw.choice(["true", "no"]),
                    ts=f"{draw.choice([2019, 2020, 2022])}-{draw.randint(1, 12):02d}-01 00:00:00") for _ in range(n)]
    return rows + rows[:n // 4]


def plain_intervals(rows):
    """(id, from, to, values) from prepared rows with updated_at."""
    out = []
    low = lambda values: tuple((v is not None, v) if v is not None else (False,) for v in values)
    for id in sorted({r[0] for r in rows if r[0] is not None}):
        now = {}
        for r in rows:
            if r[0] == id:
                now[r[1]] = max(now.get(r[1], r[2:]), r[2:], key=low)
        runs = [next(run) for _, run in itertools.groupby(sorted(now.items()), key=lambda item: item[1])]
        out += [(id, start, end, *values) for (start, values), end in zip(runs, [t for t, _ in runs[1:]] + [None], strict=True)]
    return out


def test_fleet_changes(spark):
    schema = "manufacturer string, model string, quantity double"
    old = spark.createDataFrame([("tata ", "X", 1000.0), ("A", None, 1.0), ("A", "b", 2.0), ("a", " B\t", 3.0), ("Gone", "1", 0.0)], schema)
    new = spark.createDataFrame([("Tata", "x", 1200.0), ("A", "", 1.0), ("A", "B", 5.0), ("New", "1", 7.0)], schema)
    assert sorted(map(tuple, market.fleet_changes(old, new).collect())) == [
        ("A", "", 1.0, 1.0, "unchanged"), ("A", "B", 5.0, 5.0, "unchanged"), ("GONE", "1", 0.0, None, "removed"),
        ("NEW", "1", None, 7.0, "added"), ("TATA", "X", 1000.0, 1200.0, "changed")]


def test_inputs_come_from_the_first_folder_that_holds_them(spark, tmp_dir):
    """Line breaks, quotes and blanks survive; header-only copies further on and deeper ones are not read."""
    fleet = fleet_df(spark, [('A "x"', " b\nc ", "1,5", None), ("NA", "", "2", "\ttab"), ("a,b", "\r\n", "3", '"')])
    write_csv(fleet, f"{tmp_dir}/download/a/b/fleet_models.csv")
    write_csv(fleet.limit(0), f"{tmp_dir}/docs/fleet_models.csv")
    write_csv(fleet, f"{tmp_dir}/docs/deeper/charging_stations.csv")
    stations_df(spark, [station("1", "c", "BR", "SP", "NaN", "1", float("nan"), 2.0)]).write.parquet(f"{tmp_dir}/base/charging_stations.parquet")
    roots = [src.Folder(f"{tmp_dir}/download", subfolders=True), f"{tmp_dir}/docs", f"{tmp_dir}/base"]
    found = inputs.delivered_inputs(spark, roots, ("fleet_models", "charging_stations"))
    assert [(r.table, os.path.basename(r.origin), r.rows, r.missing) for r in found.collect()] == [
        ("fleet_models", "download", 3, 3), ("charging_stations", "base", 1, 3)]
    read, origin = src.first_source(spark, roots, "fleet_models")
    assert sorted(map(tuple, read.fillna("").collect())) == sorted(map(tuple, fleet.fillna("").collect()))
    with pytest.raises(FileNotFoundError) as missing:
        src.locate_table(spark, roots, "sales_monitor")
    assert all(folder in str(missing.value) for folder in ("download and its subfolders", "docs", "base", "sales_monitor.csv"))


def test_map_cells_round_down(spark):
    cells = spark.createDataFrame([(-0.1, 0.5), (0.0, -0.5)], "latitude double, longitude double").select(*geography.map_cell())
    assert [tuple(r) for r in cells.collect()] == [(-1, 1), (0, -1)]
