"""Jobs over the station map, compared with plain versions over all pairs of a few places."""

import math
import os
import random
from collections import Counter

import pytest

from evmarket.operators import geography, networks
from evmarket.plans import coverage
from tests.fixtures import aliases_df, sales_df, station, stations_df


def km(a, b):
    """Haversine distance of two (latitude, longitude)."""
    (p, q), (r, s) = ((math.radians(x) for x in place) for place in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def places(seed, n):
    """Clustered places, a few at the poles and on both sides of longitude 180."""
    draw = random.Random(seed)
    near = [(draw.gauss(-23, 0.3), draw.gauss(-46, 0.3)) for _ in range(n)]
    wide = [(draw.uniform(-89, 89), draw.uniform(-180, 180)) for _ in range(n // 2)]
    return near + wide + [(90.0, 10.0), (89.9, -170.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -179.9), (0.0, -180.0)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double")


@pytest.mark.parametrize("n", [1, 60])
def test_nearest_equals_all_pairs(spark, n):
    some, others = places(1, n), places(2, 2 * n)[:-3]
    found = {(r.latitude, r.longitude): r.nearest_km
             for r in geography.nearest_km(frame(spark, some + some[:3]), frame(spark, others + some[:1] + others[:5])).collect()}
    assert len(found) == len(set(some))
    assert found[some[0]] == 0.0
    for place in some:
        assert found[place] == pytest.approx(min(km(place, o) for o in others + some[:1]), abs=1e-6)


def test_a_crowd_does_not_narrow_the_search_elsewhere(spark):
    # Made-up places: 1,600 far apart, and 100 within a few metres.
    wide = [(-20 + i * 0.1, -60 + j * 0.1) for i in range(40) for j in range(40)]
    crowd = [(-3.0 + i * 1e-6, -38.0) for i in range(100)]
    places = spark.createDataFrame(wide + crowd, "latitude double, longitude double")
    assert geography._first_width(geography.with_point(places)) > geography.km_chord(5)


def test_nearest_without_others_is_null(spark):
    [row] = geography.nearest_km(frame(spark, [(1.0, 2.0)]), frame(spark, [])).collect()
    assert row.nearest_km is None
    assert geography.nearest_km(frame(spark, []), frame(spark, [(1.0, 2.0)])).count() == 0


def plain_sites(places, radius, k):
    open_, chosen = set(places), []
    while open_ and len(chosen) < k:
        best = min(set(places), key=lambda p: (-sum(km(p, o) <= radius for o in open_), p))
        new = {o for o in open_ if km(best, o) <= radius}
        open_ -= new
        chosen.append((len(chosen) + 1, *best, len(new), len(set(places)) - len(open_)))
    return chosen


@pytest.mark.parametrize("n,radius,k", [(40, 25.0, 6), (3, 30.0, 50), (0, 1.0, 3)])
def test_sites_equal_plain_greedy_choice(spark, n, radius, k):
    given = places(3, n)
    assert [tuple(r) for r in geography.best_sites(frame(spark, given + given[:4]), radius, k).orderBy("position").collect()] == plain_sites(
        given, radius, k)


def store(spark, root, rows, sales=()):
    stations_df(spark, rows).write.parquet(os.path.join(root, "charging_stations.parquet"))
    aliases_df(spark).write.parquet(os.path.join(root, "state_aliases.parquet"))
    sales_df(spark, sales).write.parquet(os.path.join(root, "sales_monitor.parquet"))


ROWS = [
    station("1", "a", "br", "SP", "7", "false", -23.0, -46.0), station("1", "a", "br", "SP", "7", "false", -23.0, -46.0),
    station(None, "b", "BR", "RJ", "7", "0", -22.0, -43.5), station("3", "c", "BR", "RJ", "7", "true", -22.9, -43.2),
    station("4", "d", "BR", "Atlantis", "7", "1", -23.0, -46.2), station("5", "e", "US", "SP", "7", "1", -23.0, -46.0),
    station("6", "f", "BR", "SP", "7", "no", None, -46.0), station("7", "g", "BR", "SP", "7", "no", float("nan"), -46.0),
    station("8", "h", "BR", "SP", "7", "no", -95.0, -46.0), station("9", "i", "BR", None, "7", "no", -22.75, -44.5),
]


def test_every_slow_row_gets_its_distance(spark, tmp_dir):
    store(spark, tmp_dir, ROWS)
    found = sorted(((r.id, r.state, round(r.nearest_fast_km, 6)) for r in coverage.nearest_fast_charger(spark, tmp_dir).collect()), key=str)
    fast = [(-22.9, -43.2), (-23.0, -46.2)]
    want = [(r[0], state, round(min(km((r[6], r[7]), f) for f in fast), 6)) for r, state in
            zip([ROWS[i] for i in (0, 1, 2, 9)], ["Sao Paulo", "Sao Paulo", "Rio de Janeiro", "Nao informado"], strict=True)]
    assert found == sorted(want, key=str)


def test_map_cells_cover_each_states_extent(spark, tmp_dir):
    far = station("10", "j", "BR", "SP", "7", "no", -22.0, -44.5)
    store(spark, tmp_dir, [*ROWS, far])
    found = {(r.state, r.lat_cell, r.lon_cell): (r.stations, r.all_stations) for r in coverage.charging_deserts(spark, tmp_dir).collect()}
    located = [(s, math.floor(r[6] / 0.5), math.floor(r[7] / 0.5)) for r, s in [
        (ROWS[0], "Sao Paulo"), (ROWS[1], "Sao Paulo"), (ROWS[2], "Rio de Janeiro"), (ROWS[3], "Rio de Janeiro"), (ROWS[4], "Atlantis"),
        (ROWS[9], "Nao informado"), (far, "Sao Paulo")]]
    own, everyone = Counter(located), Counter(cell[1:] for cell in located)
    want = {}
    for state in ("Sao Paulo", "Rio de Janeiro"):
        lat, lon = ([c[i] for c in located if c[0] == state] for i in (1, 2))
        for i in range(min(lat), max(lat) + 1):
            for j in range(min(lon), max(lon) + 1):
                want[state, i, j] = (own[state, i, j], everyone[i, j])
    assert found == want
    assert (0, 0) in want.values() and (0, 1) in want.values()


SALES = [("BR-SP-bev-1", "2022", "1", "", "300"), ("BR-SP-bev-1", "2023", "1", "", "900"), ("BR-SP-bev-1", "2023", "1", "", "600"),
         ("BR-SP-bev-1", "2024", "1", "", "7"), ("BR-RJ-bev-1", "2023", "1", "", "50"), ("BR-RJ-bev-1", "2024", "1", "", "1"),
         ("BR-ALL-all-0", "2023", "1", "", "9999"), ("BR-ALL-all-0", "2024", "1", "", "1")]


def test_heat_equals_a_direct_sum_over_all_cells(spark, tmp_dir):
    edge = station("11", "k", "BR", "RJ", "7", "1", 0.2, 179.9)
    store(spark, tmp_dir, [*ROWS, edge], SALES)
    found = {(r.lat_cell, r.lon_cell): r.heat for r in coverage.demand_heat_map(spark, tmp_dir).collect()}
    points = [((-23.0, -46.0), 450.0)] * 2 + [(p, 50 / 3) for p in ((-22.0, -43.5), (-22.9, -43.2), (0.2, 179.9))]
    want = {}
    for i in range(-180, 180):
        for j in range(-360, 360):
            apart = [(km(((i + 0.5) / 2, (j + 0.5) / 2), p), units) for p, units in points if abs((i + 0.5) / 2 - p[0]) < 1]
            if any(d < 100 for d, _ in apart):
                want[i, j] = sum(units * (1 - d / 100) for d, units in apart if d < 100)
    assert found == pytest.approx(want)
    assert {j for _, j in want if abs(j) > 300} == {358, 359, -360, -359}


def test_connector_gaps(spark, tmp_dir):
    kinds = [["CCS2", "CCS2", None], ["Type 2"], ["CCS2"], [], None, ["Tesla"], ["CCS2", "Type 2"]]
    states = ["SP", "SP", "RJ", "SP", "MA", None, "RS"]
    store(spark, tmp_dir, [(*station(str(i), "c", "BR", s, "7", "1")[:10], k, ROWS[0][11]) for i, (s, k) in enumerate(zip(states, kinds, strict=True))])
    found = {(r.state, r.connector): (r.stations, r.share_pct) for r in coverage.connector_gaps(spark, tmp_dir).collect()}
    assert found == {
        ("Sao Paulo", "CCS2"): (1, 50.0), ("Sao Paulo", "Type 2"): (1, 50.0), ("Rio de Janeiro", "CCS2"): (1, 100.0),
        ("Rio de Janeiro", "Type 2"): (0, 0.0), ("Maranhao", "CCS2"): (0, None), ("Maranhao", "Type 2"): (0, None),
        ("Rio Grande do Sul", "CCS2"): (1, 100.0), ("Rio Grande do Sul", "Type 2"): (1, 100.0)}


def plain_networks(places, hop):
    """Groups of places joined by hops, found place by place."""
    open_, groups = set(places), set()
    while open_:
        group = waiting = {open_.pop()}
        while waiting:
            waiting = {o for o in open_ if any(km(o, p) <= hop for p in waiting)}
            open_ -= waiting
            group = group | waiting
        groups.add(frozenset(group))
    return groups


@pytest.mark.parametrize("n,hop", [(150, 5.0), (150, 12.0), (150, 900.0), (150, 30000.0), (0, 50.0)])
def test_networks_equal_a_plain_search(spark, n, hop):
    given = places(4, n)
    found = {}
    for r in networks.place_networks(frame(spark, given + given[:9]), hop).collect():
        found.setdefault(str(r.network), []).append((r.latitude, r.longitude))
    assert sum(map(len, found.values())) == len(set(given))
    assert set(map(frozenset, found.values())) == plain_networks(given, hop)


def test_groups_of_a_long_chain_and_a_hub(spark):
    draw = random.Random(1)
    names = draw.sample(range(1000), 200)
    links = [*zip(names[:100], names[1:101], strict=True), *((names[101], n) for n in names[102:]), (5000, 5000), (names[0], names[1])]
    found = dict(map(tuple, networks.connected_groups(spark.createDataFrame(links, "node long, top long")).collect()))
    chain, hub = names[:101], names[101:]
    assert found == {n: min(group) for group in (chain, hub) for n in group if n != min(group)}


def test_charging_networks(spark, tmp_dir):
    fast = [station("1", "a", "BR", "SP", "7", "1", -23.0, -46.0), station("1", "a", "BR", "SP", "7", "1", -23.0, -46.0),
            station("2", "a", "BR", "RJ", "7", "1", -23.3, -46.1), station(None, "a", "BR", None, "7", "1", -23.3, -46.2),
            station("3", "a", "BR", "N/A", "7", "1", 1.0, 179.9), station("4", "a", "BR", None, "7", "1", 1.0, -179.9),
            station("5", "a", "BR", "SP", "7", "0", -23.2, -46.0), station("6", "a", "US", "SP", "7", "1", -23.2, -46.0)]
    store(spark, tmp_dir, fast)
    assert sorted(map(tuple, coverage.charging_networks(spark, tmp_dir).collect())) == [
        (-23.3, -46.2, 3, 2, ["Rio de Janeiro", "Sao Paulo"]), (1.0, -179.9, 2, 2, [])]
