import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from evmarket.streaming.fleet import stream_manufacturer_totals
from evmarket.streaming.grid import stream_grid_records
from evmarket.streaming.stations import upsert_stations
from tests.fixtures import ALIASES, EXAMPLE_STATIONS, FLEET_SCHEMA, STATION_SCHEMA, aliases_df, station
from tests.test_grid import row


def write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as ``parts`` Parquet files under ``folder``, one file per part."""
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def versions_rows():
    t = lambda d: f"2024-01-{d:02d} 00:00:00"
    return [
        station("1", "A", "BR", "SP", "10", "1", ts=t(1)),
        station("1", "A2", "BR", "SP", "11", "1", ts=t(5)),
        station("1", "A0", "BR", "SP", "9", "1", ts=t(3)),
        station("2", "B", "BR", "RJ", "20", "0", ts=t(2)),
        station("2", "B", "BR", "RJ", "20", "0", ts=t(2)),
        station(None, "Q", "BR", "RJ", "20", "0", ts=t(2)),
        station("3", "C", "US", "MA", "30", "0", ts=t(4)),
    ]


def test_every_run_stores_the_current_table(spark, tmp_dir):
    source, table = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "tbl")
    for i in range(3):
        rows = [station(str(i), f"C{i}", "BR", "SP", "10", "1"), station("x", f"X{i}", "BR", "SP", "10", "1", ts=f"2024-02-0{i + 1} 00:00:00")]
        write_parts(spark, rows, STATION_SCHEMA, source, 2)
        want = {**{str(j): f"C{j}" for j in range(i + 1)}, "x": f"X{i}"}
        for _ in range(2):
            assert {r.id: r.city for r in upsert_stations(spark, source, table).collect()} == want
        stored = spark.read.parquet(os.path.join(table, "current", f"v={i:012d}"))
        assert {r.id: r.city for r in stored.collect()} == want
        assert spark.read.parquet(os.path.join(table, "changes", f"v={i:012d}")).count() == 2
    assert len(os.listdir(os.path.join(table, "current"))) == 3


def test_changes_of_a_run_that_stopped_reach_the_table(spark, tmp_dir, monkeypatch):
    from evmarket.streaming import common

    source, table = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "tbl")
    write_parts(spark, versions_rows()[:4], STATION_SCHEMA, source, 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(common, "latest_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_stations(spark, source, table, max_files_per_trigger=1)
    assert not os.path.exists(os.path.join(table, "current"))
    assert {r.id: r.city for r in upsert_stations(spark, source, table).collect()} == {"1": "A2", "2": "B"}


def test_stations_added_whatever_the_batches(spark, tmp_dir):
    from evmarket.streaming.stations import stream_stations_added

    t = "2023-{:02d}-15 12:00:00".format
    rows = [
        station("1", "a", "br", "SP", "7", "1", ts=t(5)), station("1", "a", "BR", " sao paulo", "9", "1", ts=t(3)),
        station("1", "a", "BR", "RJ", "7", "1", ts=t(6)), station("2", "a", "BR", "SP", "7", "1", ts=t(3)),
        station("2", "a", "BR", "SP", "7", "1", ts=t(3)), station("3", "a", "BR", None, "7", "1", ts=t(4)),
        station(None, "a", "BR", "SP", "7", "1", ts=t(1)), station("4", "a", "US", "SP", "7", "1", ts=t(1)),
        station("5", "a", " BR", "SP", "7", "1", ts=t(1)), station("3", "a", "BR", "N/A", "7", "1", ts=t(2)),
    ]
    want = {("Sao Paulo", dt.date(2023, 3, 1), 2), ("Rio de Janeiro", dt.date(2023, 6, 1), 1), ("Nao informado", dt.date(2023, 2, 1), 1)}
    for name, order in (("one", rows), ("two", rows[::-1])):
        root, work = os.path.join(tmp_dir, name), os.path.join(tmp_dir, f"{name}-work")
        aliases_df(spark, ALIASES).write.parquet(os.path.join(root, "state_aliases.parquet"))
        for part in (order[:4], order[4:]):
            write_parts(spark, part, STATION_SCHEMA, os.path.join(root, "charging_stations.parquet"), 2)
            added = stream_stations_added(spark, root, work, max_files_per_trigger=1)
        assert sorted(map(tuple, added.collect())) == sorted(want)


def test_live_ranking_survives_a_restart(spark, tmp_dir):
    from evmarket.operators import cleaning, regions
    from evmarket.streaming.stations import stream_state_ranking

    aliases_df(spark, ALIASES).write.parquet(os.path.join(tmp_dir, "state_aliases.parquet"))
    source, work = os.path.join(tmp_dir, "charging_stations.parquet"), os.path.join(tmp_dir, "work")
    for part in (EXAMPLE_STATIONS[:2], EXAMPLE_STATIONS[2:]):
        write_parts(spark, part, STATION_SCHEMA, source, 1)
        live = stream_state_ranking(spark, tmp_dir, work)
    batch = regions.measure_states(cleaning.station_features(spark.read.parquet(source)), aliases_df(spark, ALIASES))
    ranked = regions.state_attractiveness(batch)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, ranked.select(*live.columns).collect()))


def test_upsert_resumes_and_reruns(spark, tmp_dir):
    rows = versions_rows()
    source = os.path.join(tmp_dir, "src")
    table = os.path.join(tmp_dir, "tbl")
    write_parts(spark, rows[:4], STATION_SCHEMA, source, 2)
    first = {r.id: r.city for r in upsert_stations(spark, source, table).collect()}
    assert first == {"1": "A2", "2": "B"}
    write_parts(spark, rows[4:], STATION_SCHEMA, source, 2)
    second = {r.id: r.city for r in upsert_stations(spark, source, table).collect()}
    assert second == {"1": "A2", "2": "B", "3": "C"}
    again = {r.id: r.city for r in upsert_stations(spark, source, table).collect()}
    assert again == second


def test_fleet_stream_matches_batch(spark, tmp_dir):
    rows = [(f"m{i}", ["X", "Y", None, "x"][i % 4], str(i), None) for i in range(40)] + [("m1", "Y", "1", None)] * 2
    source = os.path.join(tmp_dir, "fleet")
    write_parts(spark, rows[:20], FLEET_SCHEMA, source, 2)
    work = os.path.join(tmp_dir, "work")
    stream_manufacturer_totals(spark, source, work, max_files_per_trigger=1)
    write_parts(spark, rows[20:], FLEET_SCHEMA, source, 3)
    got = {r.manufacturer: (r.units, r.rank) for r in stream_manufacturer_totals(spark, source, work, 1).collect()}
    units = {}
    for _, m, q, _ in rows:
        if m is not None:
            units[m] = units.get(m, 0.0) + float(q)
    order = sorted(units, key=lambda m: (-units[m], m))
    assert got == {m: (units[m], i + 1) for i, m in enumerate(order)}


def test_grid_stream_emits_each_markup_once(spark, tmp_dir):
    a, b, c = row(["M1", "F1", "1", "1%"]), row(["M2", "F2", "2", "2%"]), row(["M3", "F3", "3"])
    snaps = [(1, a + b), (2, b + c), (3, a)]
    source = os.path.join(tmp_dir, "grid")
    work = os.path.join(tmp_dir, "work")
    schema = "snapshot_id long, html string"
    write_parts(spark, snaps[:2], schema, source, 2)
    stream_grid_records(spark, source, work, max_files_per_trigger=1)
    write_parts(spark, snaps[2:], schema, source, 1)
    got = sorted(tuple(r) for r in stream_grid_records(spark, source, work, 1).collect())
    assert got == [("M1", "F1", "1", "1%"), ("M2", "F2", "2", "2%")]
