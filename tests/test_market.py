from evmarket.operators import cleaning, market
from tests.fixtures import EXAMPLE_FLEET, fleet_df


def prepared(spark, rows):
    return cleaning.prepare_fleet(fleet_df(spark, rows))


def test_prepare_fleet(spark):
    rows = prepared(spark, [("A", "BrandX", "100", "10,0"), ("", "b", "x", "1.234,5"), (None, None, "-", None)]).collect()
    assert [tuple(r) for r in rows] == [("A", "BrandX", 100.0, 10.0), (None, "b", 0.0, None), (None, None, 0.0, None)]


def test_trimmed_headers(spark):
    raw = fleet_df(spark, EXAMPLE_FLEET).toDF(" Modelo", "Fabricante\t", "Quantidade", " MarketShare ")
    assert cleaning.prepare_fleet(raw).count() == 3


def test_example_measures(spark):
    fleet = prepared(spark, EXAMPLE_FLEET)
    assert tuple(market.fleet_totals(fleet).collect()[0]) == (600, 3, 2)
    assert [tuple(r) for r in market.manufacturer_totals(fleet).orderBy("rank").collect()] == [("BrandX", 400.0, 1), ("BrandY", 200.0, 2)]
    assert tuple(market.market_leader(fleet).collect()[0]) == ("BrandX", 400, 66.67)
    assert tuple(market.top_n_concentration(fleet).collect()[0]) == (600.0, 100.0)
    assert tuple(market.top_model(fleet).collect()[0]) == ("C", 300)
    assert [r.modelo for r in market.top_models(fleet, 2).orderBy("position").collect()] == ["C", "B"]


def test_null_manufacturer_counts_in_share_only(spark):
    fleet = prepared(spark, [("m1", "X", "60", None), ("m2", None, "40", None)])
    assert tuple(market.market_leader(fleet).collect()[0]) == ("X", 60, 60.0)
    assert tuple(market.top_n_concentration(fleet).collect()[0]) == (60.0, 60.0)
    assert [r.manufacturer for r in market.manufacturer_totals(fleet).collect()] == ["X"]


def test_null_group_larger_than_leader(spark):
    fleet = prepared(spark, [("m1", "X", "10", None), ("m2", None, "90", None)])
    assert tuple(market.market_leader(fleet).collect()[0]) == ("X", 10, 10.0)


def test_empty_fleet(spark):
    fleet = prepared(spark, [])
    assert tuple(market.fleet_totals(fleet).collect()[0]) == (0, 0, 0)
    assert tuple(market.market_leader(fleet).collect()[0]) == ("Sem dados", 0, 0.0)
    assert tuple(market.top_model(fleet).collect()[0]) == ("Sem dados", 0)
    assert tuple(market.top_n_concentration(fleet).collect()[0]) == (0.0, 0.0)


def test_top_model_null_model_and_ties(spark):
    fleet = prepared(spark, [(None, "Z", "50", None), ("B", "Y", "50", None), ("A", None, "50", None), ("A", "X", "50", None)])
    assert tuple(market.top_model(fleet).collect()[0]) == ("A", 50)
    order = [(r.modelo, r.fabricante) for r in market.top_models(fleet, 4).orderBy("position").collect()]
    assert order == [("A", "X"), ("A", None), ("B", "Y"), (None, "Z")]


def test_model_totals_sum_across_brands(spark):
    fleet = prepared(spark, [("A", "X", "10", None), ("A", "Y", "15", None), ("B", "X", "20", None)])
    assert [tuple(r) for r in market.top_model_totals(fleet).orderBy("rank").collect()] == [(1, "A", 25.0), (2, "B", 20.0)]


def test_distinct_values_keep_null(spark):
    fleet = prepared(spark, [("A", "X", "1", None), ("A ", None, "1", None), (None, "X", "1", None)])
    got = sorted(market.distinct_values(fleet).collect(), key=lambda r: (r[0], r[1] is None, str(r[1])))
    assert [tuple(r) for r in got] == [("manufacturer", "X"), ("manufacturer", None), ("model", "A"), ("model", "A "), ("model", None)]


def test_manufacturer_rank_is_distributed_and_total(spark):
    rows = [(f"m{i}", f"B{i % 37}", str(i % 11), None) for i in range(500)]
    fleet = prepared(spark, rows).repartition(9)
    ranks = sorted(r.rank for r in market.manufacturer_totals(fleet).collect())
    assert ranks == list(range(1, 38))
