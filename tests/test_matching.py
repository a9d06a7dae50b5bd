"""Cars matched between listings, compared with a plain version over all pairs."""

import random

import pytest

from evmarket.operators import matching

NAMES = "model string, manufacturer string"


def keys(spark, rows):
    return {r.car for r in matching.car_keys(spark.createDataFrame(rows, NAMES)).collect()}


def test_keys_ignore_prefix_spacing_and_case(spark):
    same = [("BYD Dolphin Mini", "BYD"), ("DolphinMini", "Byd"), (" byd\tDOLPHIN-mini ", "byd ")]
    assert keys(spark, same) == {"byddolphinmini"}
    assert keys(spark, [("BYDolphin", "BYD"), ("É-208", None), (None, "X"), ("BYD", "BYD"), (" - ", "X")]) == {"bydbydolphin", "e208", "bydbyd"}


def runs(name):
    return {name[i:i + 3] for i in range(len(name) - 2)} or {name}


def plain(cars, others, threshold):
    found = {}
    for car in set(cars):
        scored = [(-len(runs(car) & runs(o)) / len(runs(car) | runs(o)), o) for o in set(others)]
        away, other = min(scored, default=(0, None))
        found[car] = (other, -away) if -away >= threshold else (None, None)
    return found


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
def test_most_similar_equals_all_pairs(spark, threshold):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.randint(1, 9)))
    cars = [draw.choice(["byd", "gwm", ""]) + word() for _ in range(120)]
    others = [draw.choice(["byd", "gwm", ""]) + word() for _ in range(120)] + cars[:10] + ["x", "xy"]
    frames = [spark.createDataFrame([(c,) for c in sorted(set(names))], "car string") for names in (cars + ["xy", "x"], others)]
    found = {r.car: (r.grid_car, r.similarity) for r in matching.most_similar(*frames, threshold).collect()}
    assert found == plain(cars + ["xy", "x"], others, threshold)


def test_no_others_leave_every_car_unmatched(spark):
    some, none = (spark.createDataFrame(rows, "car string") for rows in ([("abc",)], []))
    assert [tuple(r) for r in matching.most_similar(some, none).collect()] == [("abc", None, None)]
    assert matching.most_similar(none, some).count() == 0
