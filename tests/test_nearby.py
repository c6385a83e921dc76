"""Nearest places against a comparison of all pairs."""

import math
import random

from dealsift.operators import nearby


def metres(a, b):
    """Angle between unit vectors, times the radius."""
    def unit(p):
        lat, lng = math.radians(p[1]), math.radians(p[2])
        return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)

    return 2 * 6_371_000 * math.asin(min(1, math.dist(unit(a), unit(b)) / 2))


def check(spark, rows, k=3):
    found = {}
    for r in nearby.nearest_places(spark.createDataFrame(rows, "place_id string, lat double, lng double"), k).collect():
        found.setdefault(r["place_id"], {})[r["near_rank"]] = (r["distance_m"], r["near_place_id"])
    real = [p for p in rows if p[1] is not None and p[2] is not None and -90 <= p[1] <= 90 and -180 <= p[2] <= 180]
    assert set(found) == ({p[0] for p in real} if len(real) > 1 else set())
    for p in real if len(real) > 1 else []:
        want = sorted((round(metres(p, q), 3), q[0]) for q in real if q is not p)[:k]
        got = [found[p[0]][i] for i in range(1, len(want) + 1)]
        assert len(found[p[0]]) == len(want)
        assert all(abs(g[0] - w[0]) < 0.01 for g, w in zip(got, want)), (p, got, want)
        if len({w[0] for w in want}) == len(want):
            assert [g[1] for g in got] == [w[1] for w in want]


def test_towns_islands_meridian_and_poles(spark):
    """Places made up for the test."""
    rng = random.Random(4)
    rows = [(25.03 + rng.gauss(0, 0.01), 121.5 + rng.gauss(0, 0.01)) for _ in range(150)]
    rows += [(24.1 + rng.gauss(0, 1e-5), 120.6 + rng.gauss(0, 1e-5)) for _ in range(40)]
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    rows += [(-17 + rng.gauss(0, 0.1), rng.choice([-1, 1]) * (180 - rng.random() / 10)) for _ in range(15)]
    rows += [(89.99, 10), (89.99, -170), (-89.999, 0), (23.1, 121.9), (-50.0, -20.0)]
    rows += [(91.0, 0.0), (0.0, 181.0), (None, 1.0), (1.0, None), (float("nan"), 0.0)]
    check(spark, [(f"p{i:03}", *map(lambda x: x if x is None else float(x), p)) for i, p in enumerate(rows)])


def test_same_coordinates_come_by_id(spark):
    rows = [(f"s{i}", 22.5, 120.25) for i in range(9)] + [("n", 90.0, 5.0), ("m", 90.0, 77.0), ("e", 3.0, 180.0), ("w", 3.0, -180.0)]
    got = {(r["place_id"], r["near_rank"]): (r["near_place_id"], r["distance_m"]) for r in
           nearby.nearest_places(spark.createDataFrame(rows, "place_id string, lat double, lng double"), 3).collect()}
    assert [got["s0", i] for i in (1, 2, 3)] == [("s1", 0.0), ("s2", 0.0), ("s3", 0.0)]
    assert [got["s7", i] for i in (1, 2, 3)] == [("s0", 0.0), ("s1", 0.0), ("s2", 0.0)]
    assert got["n", 1] == ("m", 0.0) and got["w", 1] == ("e", 0.0)


def test_few_or_no_places(spark):
    for n in range(4):
        check(spark, [(f"p{i}", 10.0 * i, 5.0) for i in range(n)])
