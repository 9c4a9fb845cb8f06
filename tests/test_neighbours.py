"""Nearest neighbours against all distances. The places are made up for the test."""

import math
import random
import tracemalloc

import numpy as np
import pytest

from tablewright.operators import neighbours
from tablewright.operators.neighbours import nearest
from tablewright.plans import homes


def metres(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def plain(rows, k):
    out = []
    for i, *here in rows:
        near = sorted((metres(here, there), j) for j, *there in rows if j != i)[:k]
        out += [(i, n, j, d) for n, (d, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, k", [(1, 5), (4, 5), (6, 5), (700, 5), (700, 1)])
def test_nearest(spark, monkeypatch, size, k):
    monkeypatch.setattr(neighbours, "CELL_SPOTS", 20)
    rng = random.Random(size)
    places = [(34 + rng.gauss(0, 0.01), -118 + rng.gauss(0, 0.01)) for _ in range(size // 2 + 1)]
    places += [(rng.uniform(-90, 90), rng.choice([-179.9999, 180.0, rng.uniform(-180, 180)])) for _ in range(size // 4)]
    rows = [(i * 3 % 1009, *(places[0] if rng.random() < 0.1 else rng.choice(places))) for i in range(size)]
    found = nearest(spark.createDataFrame(rows, "id long, latitude double, longitude double"), k)
    assert sorted(map(tuple, found.collect())) == plain(rows, k)


def test_other_columns_come_from_the_neighbour(spark):
    rows = [(1, 34.0, -118.0, None), (2, 34.0, -118.0, math.nan), (3, 34.1, -118.0, 0.5), *((i, 34.2, -118.0, float(i)) for i in range(4, 20))]
    found = nearest(spark.createDataFrame(rows, "id long, latitude double, longitude double, error double"), 3)
    errors = {i: repr(e) for i, *_, e in rows}
    assert found.columns == ["id", "rank", "neighbour_id", "distance_m", "neighbour_error"]
    found = found.collect()
    assert sorted(r[:4] for r in found) == plain([r[:3] for r in rows], 3)
    assert all(repr(r.neighbour_error) == errors[r.neighbour_id] for r in found)


def test_neighbours_found_in_the_own_cell_are_not_shuffled_again(spark, data_root):
    found = homes.nearest_homes(spark, f"{data_root}/sf0.001")
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_homes(spark):
    assert nearest(spark.createDataFrame([], "id long, latitude double, longitude double"), 5).count() == 0


def test_nearest_homes(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    known = homes.acquired_homes(spark, tables_dir, ["latitude", "longitude"], placeholders=False).collect()
    errors = {r.parcelid: r.logerror for r in known}
    found = homes.nearest_homes(spark, tables_dir).collect()
    assert sorted(r[:4] for r in found) == plain([(r.parcelid, r.latitude / 1e6, r.longitude / 1e6) for r in known], 5)
    assert all(errors[r.neighbour_id] == r.neighbour_logerror for r in found)


def test_cells_in_reach_are_found_without_comparing_all(monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS", 512)
    rng, depth = np.random.default_rng(0), 13
    unit = neighbours._unit(rng.normal(34, 0.5, 40_000), rng.normal(-118, 0.5, 40_000))
    axes, cuts = neighbours._halve(unit, depth)
    node = np.ones(len(unit), np.int64)
    for _ in range(depth):
        node = 2 * node + (unit[np.arange(len(unit)), axes[node]] > cuts[node])
    order, (ids, first) = np.argsort(node, kind="stable"), np.unique(np.sort(node), return_index=True)
    lo, hi = (f.reduceat(unit[order], first) for f in (np.minimum, np.maximum))
    spots, chord = unit[:2000], rng.uniform(0, 1e-3, 2000)
    boxes = neighbours._boxes(np.column_stack([ids, lo, hi]), depth)
    tracemalloc.start()
    found = {(int(r), int(c)) for rows, cells in neighbours._reached(spots, chord, boxes) for r, c in zip(rows, cells)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    plain = set()
    for r, (spot, reach) in enumerate(zip(spots, chord)):
        gap = np.maximum(np.maximum(lo - spot, spot - hi), 0)
        plain |= {(r, int(c)) for c in ids[(gap**2).sum(axis=1) <= reach**2]}
    # One number for each spot and cell would take 131 MB.
    assert found == plain and peak < 30e6
