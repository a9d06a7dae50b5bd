import pytest
from pyspark.sql import functions as F

from evmarket.functions import (
    coerce_numeric, null_if_missing, parse_flag, parse_percent, round0, round2, strip_ws, text_key, title_case,
    truncate_long,
)
from evmarket.operators.cleaning import city_or_default


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return dict((r[0], r[1]) for r in df.select("v", fn(F.col("v"))).collect())


def test_coerce_numeric(spark):
    got = one_column(spark, ["7.4", "22.0", " 50 ", "1e2", "50 kW", "7,4", "x", "inf", "Infinity", "NAN", "0x10", "", None, ".5", "1.", "-3", "NA", "1d"], coerce_numeric)
    assert got == {"7.4": 7.4, "22.0": 22.0, " 50 ": 50.0, "1e2": 100.0, "50 kW": None, "7,4": None, "x": None,
                   "inf": None, "Infinity": None, "NAN": None, "0x10": None, "": None, None: None, ".5": 0.5,
                   "1.": 1.0, "-3": -3.0, "NA": None, "1d": None}


def test_coerce_numeric_default(spark):
    got = one_column(spark, ["x", None, "-", "12"], lambda c: coerce_numeric(c, default=0.0))
    assert got == {"x": 0.0, None: 0.0, "-": 0.0, "12": 12.0}


def test_parse_percent(spark):
    got = one_column(spark, ["10,5%", "2", " 0,5 % ", "0,0153%", "0.001530", "0", "1.234,5", "x", None, "NaN"], parse_percent)
    assert got == {"10,5%": 10.5, "2": 2.0, " 0,5 % ": 0.5, "0,0153%": 0.0153, "0.001530": 0.00153, "0": 0.0,
                   "1.234,5": None, "x": None, None: None, "NaN": None}


def test_parse_flag(spark):
    got = one_column(spark, ["TRUE", "True", "Yes", "1", "Y", "t", "1.0", " true", "0", "no", "", None], parse_flag)
    assert got == {"TRUE": True, "True": True, "Yes": True, "1": True, "Y": False, "t": False, "1.0": False,
                   " true": False, "0": False, "no": False, "": False, None: False}


@pytest.mark.parametrize(
    "raw,key",
    [("Sao-Paulo 123", "saopaulo123"), ("SÃO PAULO", "saopaulo"), ("Rio de Janeiro", "riodejaneiro"), ("S.P.", "sp"),
     ("--", ""), ("   ", ""), ("ﬁ Paraná", "fiparana")],
)
def test_text_key_of_spellings(spark, raw, key):
    assert one_column(spark, [raw], text_key) == {raw: key}


def test_text_key_column(spark):
    got = one_column(spark, ["SÃO PAULO", "sao-paulo", None], text_key)
    assert got == {"SÃO PAULO": "saopaulo", "sao-paulo": "saopaulo", None: None}


def test_title_case(spark):
    values = ["novo estado", "d'oeste", "  são paulo ", "RIO", "x3y", "SP ", "a-b.c", "\tmato grosso "]
    got = one_column(spark, values, lambda c: title_case(strip_ws(c)))
    assert got == {"novo estado": "Novo Estado", "d'oeste": "D'Oeste", "  são paulo ": "São Paulo", "RIO": "Rio",
                   "x3y": "X3Y", "SP ": "Sp", "a-b.c": "A-B.C", "\tmato grosso ": "Mato Grosso"}
    for raw in values:
        assert got[raw] == raw.strip().title()


def test_city_defaults(spark):
    got = one_column(spark, [None, "NA", "   ", " Sao X\t", "SAO X"], city_or_default)
    assert got == {None: "Nao informada", "NA": "Nao informada", "   ": "", " Sao X\t": "Sao X", "SAO X": "SAO X"}


def test_rounding(spark):
    df = spark.createDataFrame([(7.4,), (2.5,), (3.5,), (0.125,), (-2.5,)], "v double")
    rows = {r[0]: tuple(r[1:]) for r in df.select("v", round2("v"), round0("v"), truncate_long("v")).collect()}
    assert rows == {7.4: (7.4, 7.0, 7), 2.5: (2.5, 2.0, 2), 3.5: (3.5, 4.0, 3), 0.125: (0.12, 0.0, 0), -2.5: (-2.5, -2.0, -2)}


def test_missing_tokens_exact(spark):
    got = one_column(spark, ["NA", " NA", "na", "null", "None", "-", "#N/A"], null_if_missing)
    assert got == {"NA": None, " NA": " NA", "na": "na", "null": None, "None": None, "-": "-", "#N/A": None}
