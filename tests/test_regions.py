import pytest
from pyspark.sql import functions as F

from evmarket.operators import cleaning, regions
from tests.fixtures import EXAMPLE_STATIONS, aliases_df, station, stations_df


def prepared(spark, rows):
    return cleaning.prepare_stations(stations_df(spark, rows), aliases_df(spark))


RAW_STATES = ["SP", "sao paulo", "S.P.", "SÃO PAULO", "--", "N/A", None, "", "novo estado", "d'oeste", "toodejaneiro",
              "Metropolitan Region of Porto Alegre", "MA", "  Parana \t", "São Paulo\t", "NaN", "not informed"]


@pytest.mark.parametrize("per_distinct_text", [False, True])
def test_canonical_states(spark, per_distinct_text):
    raw = RAW_STATES
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = dict(
        regions.canonicalize_states(df, aliases_df(spark), "s", "state", per_distinct_text=per_distinct_text)
        .select("s", "state").collect()
    )
    assert got["SP"] == got["sao paulo"] == got["S.P."] == got["SÃO PAULO"] == got["São Paulo\t"] == "Sao Paulo"
    assert got["--"] == got["N/A"] == got[None] == got[""] == got["NaN"] == got["not informed"] == "Nao informado"
    assert got["novo estado"] == "Novo Estado"
    assert got["d'oeste"] == "D'Oeste"
    assert got["toodejaneiro"] == "Rio de Janeiro"
    assert got["Metropolitan Region of Porto Alegre"] == "Rio Grande do Sul"
    assert got["MA"] == "Maranhao"
    assert got["  Parana \t"] == "Parana"


def test_prepare_stations_example(spark):
    rows = sorted(prepared(spark, EXAMPLE_STATIONS).collect(), key=lambda r: r.id)
    assert tuple(rows[0]) == ("1", "Sao Paulo", "BR", "Sao Paulo", 100.0, True)
    assert rows[3].state == "Maranhao" and rows[3].country_code == "US"


def test_state_ranking_example(spark):
    metrics = regions.state_metrics(prepared(spark, EXAMPLE_STATIONS))
    ranked = {r.state: r for r in regions.state_attractiveness(metrics).collect()}
    assert set(ranked) == {"Sao Paulo", "Rio de Janeiro"}
    sp, rj = ranked["Sao Paulo"], ranked["Rio de Janeiro"]
    assert (sp.stations, sp.cities, sp.avg_power_kw, sp.fast_dc_rate, sp.rank) == (2, 2, 75.0, 50.0, 1)
    assert sp.score == pytest.approx(77.5) and rj.score == pytest.approx(72.5) and rj.rank == 2
    top = [tuple(r) for r in regions.top_states(metrics).orderBy("position").collect()]
    assert top == [(1, "Sao Paulo", 2, 2, 75.0, 50.0, 77.5), (2, "Rio de Janeiro", 1, 1, 150.0, 100.0, 72.5)]
    assert regions.recommended_state(metrics).collect()[0][0] == "Sao Paulo"
    norms = {r.state: (r.stations_norm, r.power_norm) for r in regions.max_normalize(metrics).collect()}
    assert norms == {"Sao Paulo": (1.0, 0.5), "Rio de Janeiro": (0.5, 1.0)}


def test_station_count_includes_unknown_and_null_ids(spark):
    rows = EXAMPLE_STATIONS + [station(None, "X", "br", "??", "x", "no"), station("9", "Y", " BR", "SP", "1", "1")]
    count = regions.station_count(prepared(spark, rows)).collect()[0][0]
    assert count == 4


def test_unknown_only_state_is_kept(spark):
    rows = [station("1", "X", "BR", "N/A", "0", "false")]
    ranked = regions.state_attractiveness(regions.state_metrics(prepared(spark, rows))).collect()
    assert [(r.state, round(r.score, 6), r.rank) for r in ranked] == [("Nao informado", 55.0, 1)]


def test_known_or_all_filter_rows(spark):
    mixed = prepared(spark, [station("1", "X", "BR", "N/A", "0", "false"), station("2", "Y", "BR", "SP", "0", "0")])
    assert [r.id for r in regions.known_or_all_filter(mixed).collect()] == ["2"]
    only_unknown = prepared(spark, [station("1", "X", "BR", "--", "0", "false")])
    assert [r.id for r in regions.known_or_all_filter(only_unknown).collect()] == ["1"]
    empty = prepared(spark, [])
    assert regions.known_or_all_filter(empty).count() == 0


def test_empty_ranking(spark):
    metrics = regions.state_metrics(prepared(spark, [station("4", "Boston", "US", "MA", "200", "true")]))
    assert regions.state_attractiveness(metrics).count() == 0
    assert regions.recommended_state(metrics).collect()[0][0] == "Sem dados"


def test_fast_rate_filter_and_detail(spark):
    top = regions.top_states(regions.state_metrics(prepared(spark, EXAMPLE_STATIONS)))
    assert [r.estado for r in regions.fast_rate_filter(top, 60).collect()] == ["Rio de Janeiro"]
    assert regions.fast_rate_filter(top, 0).count() == 2
    assert [r.position for r in regions.state_detail(top, "Sao Paulo").collect()] == [1]
    assert regions.state_detail(top, "sao paulo").count() == 0


def test_ranking_is_partition_independent(spark):
    rows = [station(str(i), f"c{i % 7}", "BR", ["SP", "RJ", "PR", "MA"][i % 4], str(i % 50), ["1", "0"][i % 2]) for i in range(200)]
    base = prepared(spark, rows)
    a = sorted(map(tuple, regions.state_attractiveness(regions.state_metrics(base)).collect()))
    b = sorted(map(tuple, regions.state_attractiveness(regions.state_metrics(base.repartition(7))).collect()))
    assert [x[:3] + (x[-1],) for x in a] == [x[:3] + (x[-1],) for x in b]
    for x, y in zip(a, b):
        assert x[3:6] == pytest.approx(y[3:6])


def test_top_state_share(spark):
    p = prepared(spark, EXAMPLE_STATIONS)
    row = regions.top_state_share(regions.state_metrics(p), regions.station_count(p), 1).collect()[0]
    assert tuple(row) == (2, 3, 66.67)


def test_station_rows_are_summed_without_python(spark):
    features = cleaning.station_features(stations_df(spark, EXAMPLE_STATIONS))
    assert "Python" not in regions.region_sums(features)._jdf.queryExecution().executedPlan().toString()
    by_sums = regions.measure_states(features, aliases_df(spark))
    by_rows = regions.state_metrics(prepared(spark, EXAMPLE_STATIONS))
    assert sorted(map(tuple, by_sums.select(*by_rows.columns).collect())) == sorted(map(tuple, by_rows.collect()))


def test_places_without_a_city_are_not_ranked(spark):
    rows = [station(str(i), city, "BR", "SP", "50", "true") for i, city in enumerate([None, None, " ", "Santos"])]
    [r] = regions.top_cities(prepared(spark, rows)).collect()
    assert (r.city, r.city_rank, r.stations, r.state_stations) == ("Santos", 1, 1, 4)


def test_lookup_keeps_every_row_and_matches_per_row_states(spark):
    # Each spelling repeated, as hot states are in the station table.
    rows = [(i, r) for i, r in enumerate(RAW_STATES * 5)]
    df = spark.createDataFrame(rows, "n int, s string").repartition(3)
    by_row = regions.canonicalize_states(df, aliases_df(spark), "s", "state")
    by_text = regions.canonicalize_states(df, aliases_df(spark), "s", "state", per_distinct_text=True)
    assert by_text.columns == by_row.columns
    assert sorted(by_text.collect()) == sorted(by_row.collect())
    assert by_text.count() == len(rows)


def test_top_cities_by_state(spark):
    rows = [
        station("1", "Campinas", "BR", "SP", "50", "true"),
        station("2", "Campinas", "BR", "SP", "50", "true"),
        station("3", "Santos", "BR", "Sao Paulo", "50", "true"),
        station("4", "Sao Paulo", "BR", "SP", "50", "true"),
        station("5", "Sao Paulo", "BR", "SP", "50", "true"),
        station(None, "Sao Paulo", "BR", "SP", "50", "true"),    # null id: not a station
        station("6", "Osasco", "BR", "SP", "50", "true"),         # fourth city: cut
        station("7", "Rio", "BR", "RJ", "50", "true"),
        station("8", "Nowhere", "BR", "N/A", "50", "true"),       # unknown state: left out
        station("9", "Boston", "US", "MA", "50", "true"),         # other country
    ]
    got = regions.top_cities(prepared(spark, rows), "BR", 3).orderBy("state", "city_rank").collect()
    assert [tuple(r) for r in got] == [
        ("Rio de Janeiro", 1, "Rio", 1, 1, 100.0),
        ("Sao Paulo", 1, "Campinas", 2, 6, 33.33),
        ("Sao Paulo", 2, "Sao Paulo", 2, 6, 33.33),
        ("Sao Paulo", 3, "Osasco", 1, 6, 16.67),
    ]
