"""Nearest neighbours on a sphere, found exactly.

Points are dealt to the cells of a tree that halves them again and again, so cells
hold similar numbers wherever people live. Each point first meets its own cell; its
worst neighbour there then tells which other cells could hold a nearer one, and it
visits only those. Most points have none to visit, so their neighbours are final and
are not shuffled again. The tree is drawn from a sample of limited size, which affects
how even the cells are, never the result.

Points at one spot share their distances to all others. So a spot is searched for
once, and only its few smallest ids can be anyone's neighbours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import materialize, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS = 6_371_000.0
PLACE = ["latitude", "longitude"]
#: Spots a cell should hold, the most cells there are, and about the most spots that shape them.
CELL_SPOTS = 1000
MOST_CELLS = 1 << 14
SAMPLED_SPOTS = 200_000
#: Spots that look for other cells at a time.
VISITORS = 1 << 14


def _unit(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Points in degrees as vectors from the centre of the sphere."""
    a, b = np.radians(latitude), np.radians(longitude)
    return np.column_stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])


def _metres(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distances, rows by rows, in whole metres."""
    lat1, lon1, lat2, lon2 = (np.radians(x.to_numpy()) for x in (a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
    h = np.sin((lat2 - lat1[:, None]) / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lon2 - lon1[:, None]) / 2) ** 2
    return np.rint(2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1)))).astype(np.int64)


def _halve(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of each inner node of a tree with ``2 ** depth`` cells, parents first."""
    axes, cuts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    parts = {1: points}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.ptp(part, axis=0).argmax()
            cuts[node] = np.median(part[:, axes[node]])
        upper = part[:, axes[node]] > cuts[node]
        parts[2 * node], parts[2 * node + 1] = part[~upper], part[upper]
    return axes, cuts


def _boxes(cells: np.ndarray, depth: int) -> np.ndarray:
    """Lowest and highest coordinates below each node of the tree, from those of its cells."""
    boxes = np.repeat([[np.inf] * 3 + [-np.inf] * 3], 2 << depth, axis=0)
    boxes[cells[:, 0].astype(np.int64)] = cells[:, 1:]
    for node in range((1 << depth) - 1, 0, -1):
        left, right = boxes[2 * node], boxes[2 * node + 1]
        boxes[node] = np.append(np.minimum(left[:3], right[:3]), np.maximum(left[3:], right[3:]))
    return boxes


def _reached(unit: np.ndarray, chord: np.ndarray, boxes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``unit`` and the cells that come within ``chord`` of them, in pieces.

    The tree is walked from its root, so cells far away are never looked at.
    """
    todo = [(np.arange(len(unit)), np.ones(len(unit), np.int64))]
    while todo:
        row, node = todo.pop()
        if len(row) > 2 * VISITORS:
            half = len(row) // 2
            todo += [(row[half:], node[half:]), (row[:half], node[:half])]
            continue
        box = boxes[node]
        gap = np.maximum(np.maximum(box[:, :3] - unit[row], unit[row] - box[:, 3:]), 0)
        near = (gap**2).sum(axis=1) <= chord[row] ** 2
        row, node = row[near], node[near]
        if not len(row):
            continue
        # All nodes of a piece are equally deep.
        if 2 * node[0] >= len(boxes):
            yield row, node
        else:
            todo.append((np.repeat(row, 2), np.column_stack([2 * node, 2 * node + 1]).ravel()))


def _search(seekers: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest others of ``seekers`` among ``points``, ties to the smaller id.

    ``seeker`` and ``point`` are positions in the two tables. Each spot is searched for once.
    """
    spots, spot = np.unique(seekers[PLACE].to_numpy(), axis=0, return_inverse=True)
    spots = pd.DataFrame(spots, columns=PLACE)
    by_id = points["id"].to_numpy().argsort(kind="stable")
    points, size = points.iloc[by_id], len(points)
    # One more than asked for, as a seeker may find itself.
    most = min(k + 1, size)
    found = [np.zeros((0, most), np.int64)]
    step = max(1, (1 << 21) // size)
    for start in range(0, len(spots), step):
        order = _metres(spots.iloc[start : start + step], points) * size + np.arange(size)
        found.append(np.sort(np.partition(order, most - 1, axis=1)[:, :most], axis=1))
    order = np.concatenate(found)[spot.ravel()]
    other = points["id"].to_numpy()[order % size] != seekers["id"].to_numpy()[:, None]
    rank = np.cumsum(other, axis=1)
    seeker, column = np.nonzero(other & (rank <= k))
    order = order[seeker, column]
    return pd.DataFrame({"seeker": seeker, "rank": rank[seeker, column], "point": by_id[order % size], "distance_m": order // size})


def _pairs(seekers: pa.Table, points: pa.Table, found: pd.DataFrame, extra: list[str]) -> pa.Table:
    """What was found as a table: both ids, rank, distance and the neighbours' ``extra`` columns."""
    near = points.select(["id", *extra]).take(pa.array(found["point"]))
    ids = seekers["id"].take(pa.array(found["seeker"]))
    values = [ids, pa.array(found["rank"], pa.int32()), near["id"], pa.array(found["distance_m"], pa.int64()), *near.columns[1:]]
    return pa.table(values, ["id", "rank", "neighbour_id", "distance_m", *(f"neighbour_{c}" for c in extra)])


def _chord(reach: np.ndarray) -> np.ndarray:
    """Straight distances on the unit sphere that cover ``reach`` metres."""
    # Half a metre was lost to rounding, at most, on either side.
    return 2 * np.sin(np.minimum((reach + 1) / EARTH_RADIUS, np.pi) / 2) + 1e-12


def nearest(df: DataFrame, k: int) -> DataFrame:
    """``id``, ``rank``, ``neighbour_id`` and ``distance_m`` of the ``k`` nearest others of every row.

    ``df`` has a unique whole-number ``id`` and ``latitude`` and ``longitude`` in
    degrees, none missing. Distances are whole metres; ties go to the smaller id.
    With ``k`` rows or fewer, each lists all others. Any other column of ``df`` is
    added as the neighbour's, named ``neighbour_`` and its name.
    """
    extra = [c for c in df.columns if c not in ("id", *PLACE)]
    df = df.select(F.col("id").cast("long").alias("id"), *PLACE, *extra)
    share = df.count() // SAMPLED_SPOTS + 1
    sample = df.select(*PLACE).where(F.pmod(F.xxhash64(*PLACE), F.lit(share)) == 0).distinct().toPandas()
    cells = min(MOST_CELLS, len(sample) * share // CELL_SPOTS)
    depth = max(cells, 1).bit_length() - 1
    axes, cuts = _halve(_unit(sample["latitude"], sample["longitude"]), depth)

    def locate(batches):
        for part in batches:
            unit, node = _unit(*(part[c].to_numpy() for c in PLACE)), np.ones(len(part), np.int64)
            for _ in range(depth):
                node = 2 * node + (unit[np.arange(len(part)), axes[node]] > cuts[node])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(node)], [*part.schema.names, "cell"])

    ddl = lambda columns, prefix="": "".join(f", `{prefix}{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
    by_id = Window.partitionBy(*PLACE).orderBy("id")
    points = df.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
    points = materialize(points.mapInArrow(locate, f"id long{ddl([*PLACE, *extra])}, nth int, cell long"))
    a, b = (F.radians(c) for c in PLACE)
    unit = [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]
    # One row for each cell.
    boxes = _boxes(points.groupBy("cell").agg(*[f(c) for f in (F.min, F.max) for c in unit]).toPandas().to_numpy(dtype=float), depth)

    def settle(points: pa.Table) -> pa.Table:
        """Neighbours within a cell. Points that may have nearer ones elsewhere get a ``reach`` and a row without a rank."""
        frame = points.select(["id", *PLACE]).to_pandas()
        found = _search(frame, frame, k)
        reach, last = np.full(len(frame), np.inf), found[found["rank"] == k]
        reach[last["seeker"]] = last["distance_m"]
        settled = np.ones(len(frame), bool)
        for row, cell in _reached(_unit(frame["latitude"], frame["longitude"]), _chord(reach), boxes):
            settled[row[cell != points["cell"][0].as_py()]] = False
        reach = pa.array(reach, mask=settled)
        pairs = _pairs(points, points, found, extra).append_column("reach", reach.take(pa.array(found["seeker"])))
        seekers = points.select(["id", *PLACE, "cell"]).append_column("reach", reach).filter(pa.array(~settled))
        return pa.concat_tables([pairs, seekers], promote_options="default")

    def visit(batches):
        """The other cells that reach into the circle around a point that its neighbours so far lie in."""
        for part in batches:
            unit, chord = _unit(part["latitude"], part["longitude"]), _chord(part["reach"].to_numpy())
            for start in range(0, len(part), VISITORS):
                here = slice(start, start + VISITORS)
                for row, cell in _reached(unit[here], chord[here], boxes):
                    visits = part.iloc[start + row].assign(own=lambda v: v["cell"], cell=cell)
                    yield visits[visits["cell"] != visits["own"]].drop(columns="own")

    def meet(visits: pa.Table, points: pa.Table) -> pa.Table:
        frame = visits.to_pandas()
        found = _search(frame, points.select(["id", *PLACE]).to_pandas(), k)
        return _pairs(visits, points, found[found["distance_m"].to_numpy() <= frame["reach"].to_numpy()[found["seeker"]]], extra)

    columns = ["id", "rank", "neighbour_id", "distance_m", *(f"neighbour_{c}" for c in extra)]
    pair = f"id long, rank int, neighbour_id long, distance_m long{ddl(extra, 'neighbour_')}"
    own = stage(points.groupBy("cell").applyInArrow(settle, f"{pair}, reach double, latitude double, longitude double, cell long"))
    visits = own.where("rank is null").select("id", *PLACE, "cell", "reach").mapInPandas(visit, "id long, latitude double, longitude double, cell long, reach double")
    met = visits.groupBy("cell").cogroup(points.groupBy("cell")).applyInArrow(meet, pair)
    ranked = Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
    met = met.unionByName(own.where("rank is not null and reach is not null").select(*columns)).withColumn("rank", F.row_number().over(ranked))
    near = own.where("rank is not null and reach is null").select(*columns).unionByName(stage(met.where(F.col("rank") <= k)))

    # All further rows of a spot have the neighbours of the last one that was searched for.
    last = stage(points.where(F.col("nth") == k + 1).select("id", *PLACE))
    shared = stage(near.join(last, "id").withColumnRenamed("id", "last"))
    return near.unionByName(df.select("id", *PLACE).join(shared, PLACE).where("id > last").select(*columns))
