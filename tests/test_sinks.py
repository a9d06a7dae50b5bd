import os

from pyspark.sql import functions as F

from evmarket.sources.sinks import read_csv_text, snapshot_tables, write_csv, write_csv_unless_empty, write_json


def test_csv_round_trip_keeps_blanks_and_quotes(spark, tmp_dir):
    # Made-up values that exercise separators, quotes, line breaks and padding.
    rows = [("a;b", ' "q" ', "line\nbreak", ""), ("  pad  ", "x,y", None, "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for sep in (",", ";"):
        path = os.path.join(tmp_dir, f"out{ord(sep)}")
        write_csv(df, path, sep=sep)
        back = read_csv_text(spark, path, "a string, b string, c string, d string", sep=sep)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_unless_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "empty")
    assert not write_csv_unless_empty(spark.createDataFrame([], "a string"), path)
    assert not os.path.exists(path)


def test_json_lines_and_array(spark, tmp_dir):
    df = spark.createDataFrame([(2, "b", None), (1, "a", 1.5)], "position int, estado string, v double")
    write_json(df, os.path.join(tmp_dir, "lines"), order_by="position")
    text = "".join(open(os.path.join(tmp_dir, "lines", f)).read() for f in sorted(os.listdir(os.path.join(tmp_dir, "lines"))) if f.endswith(".json"))
    assert text.splitlines() == ['{"estado":"a","v":1.5}', '{"estado":"b","v":null}']
    write_json(df, os.path.join(tmp_dir, "array"), as_array=True, order_by="position")
    arr = spark.read.text(os.path.join(tmp_dir, "array")).collect()
    assert [r.value for r in arr] == ['[{"estado":"a","v":1.5},{"estado":"b","v":null}]']


def test_snapshot_counts_copies(spark, tmp_dir):
    df = spark.createDataFrame([("x", ["a", "b"]), ("x", []), (None, None)], "k string, tags array<string>")
    got = snapshot_tables(spark, {"t": df}, tmp_dir)
    assert [tuple(r) for r in got.collect()] == [("t", 3)]
    files = os.listdir(os.path.join(tmp_dir, "t"))
    assert any(f.endswith(".csv.gz") for f in files)
    back = read_csv_text(spark, os.path.join(tmp_dir, "t"), "k string, tags string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("x", '["a","b"]'), ("x", "[]"), (None, None)], key=str)
