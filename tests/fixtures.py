"""Small input tables built by the tests, with the columns of the real inputs."""

from __future__ import annotations

STATION_SCHEMA = (
    "id string, name string, operator string, city string, country_code string, state_province string, "
    "latitude double, longitude double, power_kw string, is_fast_dc string, connector_types array<string>, "
    "updated_at timestamp"
)
FLEET_SCHEMA = "Modelo string, Fabricante string, Quantidade string, MarketShare string"
SALES_COLUMNS = ("series", "ano", "janeiro", "fevereiro", "Total")

ALIASES = [
    ("SP", "Sao Paulo"), ("Sao Paulo", "Sao Paulo"), ("RJ", "Rio de Janeiro"), ("Rio de Janeiro", "Rio de Janeiro"),
    ("MA", "Maranhao"), ("Maranhao", "Maranhao"), ("RS", "Rio Grande do Sul"), ("Rio Grande do Sul", "Rio Grande do Sul"),
    ("Metropolitan Region of Porto Alegre", "Rio Grande do Sul"), ("Too de Janeiro", "Rio de Janeiro"),
    ("Nao informado", "Nao informado"), ("Not informed", "Nao informado"),
]


def station(id, city, country, state, power, fast, lat=None, lon=None, ts="2024-01-01 00:00:00", name="s"):
    import datetime as dt

    return (id, name, None, city, country, state, lat, lon, power, fast, ["Type 2"], dt.datetime.fromisoformat(ts))


# The four stations of the end-to-end example: two in Sao Paulo, one in Rio, one in Boston.
EXAMPLE_STATIONS = [
    station("1", "Sao Paulo", "BR", "SP", "100", "True"),
    station("2", "Campinas", "BR", "Sao Paulo", "50", "false"),
    station("3", "Rio", "BR", "RJ", "150", "1"),
    station("4", "Boston", "US", "MA", "200", "true"),
]
EXAMPLE_FLEET = [("A", "BrandX", "100", "10,0"), ("B", "BrandY", "200", "20,0"), ("C", "BrandX", "300", "30,0")]
EXAMPLE_SALES = [("S", "2023", "10", "20", "30"), ("S", "2024", "30", "30", "60")]


def stations_df(spark, rows):
    return spark.createDataFrame(rows, STATION_SCHEMA)


def aliases_df(spark, rows=ALIASES):
    return spark.createDataFrame(rows, "alias string, state string")


def fleet_df(spark, rows):
    return spark.createDataFrame(rows, FLEET_SCHEMA)


def sales_df(spark, rows, columns=SALES_COLUMNS):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
