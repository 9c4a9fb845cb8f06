"""Euclidean k-means on Spark: k-means++ seeding, Lloyd steps, best of n starts.

Rows with equal features always share a cluster, so a fit works on the distinct
points, each weighted by its number of rows. The points stay on the executors,
persisted once per fit, in blocks of neighbours that know their bounds, mean and
scatter. Each pass ships only the current centres of every model still running. Most
blocks lie wholly with one centre and are added to it at once; NumPy finds the nearest
centre of each point in the others.

One pass serves many Lloyd steps. As centres move, only points near a border between
two clusters can change sides. So each partition sends a model those of its points that
lie nearest to a border, the sums of all others, and how far the centres may move before
any of the others could change. One task for each model then takes steps until it
converges or a centre has moved that far. The steps are those that full passes would
take. All restarts, every k of an elbow sweep and every feature set of a comparison (say
raw and z-scored) advance in the same passes.

Seeding is k-means++ (D-squared sampling). Each draw is an exponential race
whose random numbers are a hash of (seed, run, step, point), so the chosen
points do not depend on how the rows are partitioned. The first k centres of
a run are a valid k-means++ start for every smaller k, so a sweep seeds once
with its largest k. A point can only fall back in later races, as centres come nearer to
it; so the leaders of all coming races are found in one pass, and mostly decide them.

A run stops when the centres move less than ``tol`` times the mean feature
variance in total, or after ``max_iter`` steps. The best run then goes on until
its centres stand still, which makes them the means of their members. Clusters
are numbered in lexicographic order of their centre coordinates; rows go to the
nearest centre, ties to the lower number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import column

# The per-partition functions below run in Python workers. Shipping them by
# value means executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Centres that move less than this share of the mean feature variance stand still;
#: sums differ by about as much when their parts are added in another order.
STILL = 1e-22
#: Points of a block, and distances computed at a time.
BLOCK_POINTS = 64
CELLS = 1 << 22
#: Distinct points of a task.
TASK_POINTS = 1 << 14
#: Points near a border that a model gets in a pass at most, and all models together.
BORDER_POINTS = 1 << 17
ALL_BORDER_POINTS = 1 << 21
#: Leaders of a race, over all tasks.
LEADERS = 1 << 10


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser over a uint64 array."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def uniform_draw(ids: np.ndarray, seed: int, run: int, step: int) -> np.ndarray:
    """Uniform (0, 1] numbers from a hash of (seed, run, step, id)."""
    salt = _mix64(np.array([(seed * 1_000_003 + run) * 1_000_003 + step], dtype=np.uint64))[0]
    h = _mix64(ids.astype(np.int64).view(np.uint64) ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances, rows by centres, summed in the order of the features."""
    total = np.zeros((len(x), len(c)))
    for j in range(x.shape[1]):
        total += (x[:, j, None] - c[None, :, j]) ** 2
    return total


@dataclass(frozen=True)
class _Model:
    """A running model: its feature columns (indices into the frame) and centres."""

    cols: tuple
    centers: np.ndarray


def _groups(models: dict) -> list[tuple[list, tuple, np.ndarray]]:
    """Models sharing k and feature columns: (ids, cols, centres as models x k x d)."""
    by: dict[tuple, list] = {}
    for m, mod in models.items():
        by.setdefault((len(mod.centers), mod.cols), []).append(m)
    return [(ids, key[1], np.stack([models[m].centers for m in ids])) for key, ids in by.items()]


def _pack(batches: Iterator[pd.DataFrame], names) -> Iterator[pd.DataFrame]:
    """Blocks of neighbouring points, each with its weight, bounds, mean and scatter."""
    for pdf in batches:
        x, weight = pdf[list(names)].to_numpy(dtype=np.float64), pdf["weight"].to_numpy(dtype=np.float64)
        ids, todo, rows = pdf["point"].to_numpy(), [np.arange(len(pdf))] if len(pdf) else [], []
        while todo:
            part = todo.pop()
            if len(part) > BLOCK_POINTS:
                # Halved where it is widest, in units of the whole batch.
                axis = (np.ptp(x[part], axis=0) / np.maximum(np.ptp(x, axis=0), 1e-300)).argmax()
                order = part[np.argsort(x[part, axis], kind="stable")]
                todo += [order[: len(order) // 2], order[len(order) // 2 :]]
                continue
            own, w = x[part], weight[part]
            mean = w @ own / w.sum()
            shape = np.concatenate([[w.sum()], own.min(axis=0), own.max(axis=0), mean, w @ (own - mean) ** 2])
            rows.append((len(part), shape.tobytes(), np.column_stack([own, w]).tobytes(), ids[part].tobytes()))
        if rows:
            yield pd.DataFrame(rows, columns=["size", "shape", "points", "ids"])


def _unpack(blocks: pd.DataFrame, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of all points in the blocks."""
    points = np.frombuffer(b"".join(blocks["points"]), np.float64).reshape(-1, features + 1)
    return points[:, :-1], points[:, -1]


def _settled(lo: np.ndarray, hi: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block and model, whether one centre is nearest to all of its points, and which.

    A centre is out of the question if even the nearest place within the block's
    bounds is farther from it than the farthest place is from another centre.
    """
    g, k, d = cents.shape
    near, far = np.zeros((len(lo), g, k)), np.zeros((len(lo), g, k))
    for j in range(d):
        above, below = cents[None, :, :, j] - lo[:, None, None, j], hi[:, None, None, j] - cents[None, :, :, j]
        near += np.maximum(np.maximum(-above, -below), 0) ** 2
        far += np.maximum(above, below) ** 2
    possible = near <= far.min(axis=2, keepdims=True) * (1 + 1e-12)
    return possible.sum(axis=2) == 1, possible.argmax(axis=2)


def _partial_sums(batches: Iterator[pd.DataFrame], names, models) -> Iterator[pd.DataFrame]:
    """Per (model, cluster): row count, feature sums and squared distances.

    Blocks that lie with one centre are added as a whole; distances are computed for
    the points of the others only.
    """
    groups = _groups(models)
    dmax = max(len(mod.cols) for mod in models.values())
    acc = [np.zeros((2 + len(cols), cents.shape[0] * cents.shape[1])) for _, cols, cents in groups]
    step = max(1, CELLS // (BLOCK_POINTS * max(c.shape[0] * c.shape[1] for _, _, c in groups)))
    for pdf in (pdf.iloc[i : i + step] for pdf in batches for i in range(0, len(pdf), step)):
        shape = np.frombuffer(b"".join(pdf["shape"]), np.float64).reshape(len(pdf), -1)
        total, (lo, hi, mean, scatter) = shape[:, 0], np.split(shape[:, 1:], 4, axis=1)
        found = [_settled(lo[:, list(cols)], hi[:, list(cols)], cents) for _, cols, cents in groups]
        unsettled = np.flatnonzero(~np.all([one.all(axis=1) for one, _ in found], axis=0))
        xa, weight = _unpack(pdf.iloc[unsettled], len(names))
        block = np.repeat(unsettled, pdf["size"].to_numpy()[unsettled])
        for (_, cols, cents), sums, (one, label) in zip(groups, acc, found):
            g, k, d = cents.shape
            b, m = np.nonzero(one)
            c = label[b, m]
            cost, values = np.zeros(len(b)), []
            for j, col in enumerate(cols):
                cost += scatter[b, col] + total[b] * (mean[b, col] - cents[m, c, j]) ** 2
                values.append(mean[b, col] * total[b])
            parts = [(m * k + c, total[b], cost, values)]
            i, m = np.nonzero(~one[block])
            dist = np.zeros((len(i), k))
            for j, col in enumerate(cols):
                dist += (xa[i, col, None] - cents[m, :, j]) ** 2
            c = dist.argmin(axis=1)
            w = weight[i]
            parts.append((m * k + c, w, dist[np.arange(len(i)), c] * w, [xa[i, col] * w for col in cols]))
            for flat, w, cost, values in parts:
                for row, value in enumerate([w, cost, *values]):
                    sums[row] += np.bincount(flat, value, g * k)
    out = []
    for (ids, cols, cents), sums in zip(groups, acc):
        k = cents.shape[1]
        for i, values in enumerate(sums.T.tolist()):
            out.append((ids[i // k], i % k, *values, *[0.0] * (dmax - len(cols))))
    yield pd.DataFrame(out, columns=["model", "cluster", "n", "cost", *[f"s{j}" for j in range(dmax)]])


def _lloyd_pass(frame: DataFrame, names, models: dict) -> dict:
    """One scan: per model, (counts, sums, cost per cluster)."""
    dmax = max(len(mod.cols) for mod in models.values())

    def fn(batches):
        return _partial_sums(batches, names, models)

    values = ["n", "cost", *[f"s{j}" for j in range(dmax)]]
    parts = frame.mapInPandas(fn, ", ".join(["model int", "cluster int", *[f"{v} double" for v in values]]))
    rows = parts.groupBy("model", "cluster").agg(*[F.sum(v).alias(v) for v in values]).collect()
    out = {m: [np.zeros(len(mod.centers)), np.zeros(mod.centers.shape), np.zeros(len(mod.centers))]
           for m, mod in models.items()}
    for r in rows:
        n, sums, cost = out[r["model"]]
        j = r["cluster"]
        n[j], cost[j] = r["n"], r["cost"]
        sums[j] = [r[f"s{i}"] for i in range(sums.shape[1])]
    return out


def _room(lo: np.ndarray, hi: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block, how far all centres may move before any of its points could leave the
    centre that is nearest now, and which that is. Negative if points may be apart now."""
    near, far = np.zeros((len(lo), len(cents))), np.zeros((len(lo), len(cents)))
    for j in range(cents.shape[1]):
        above, below = cents[:, j] - lo[:, j, None], hi[:, j, None] - cents[:, j]
        near += np.maximum(np.maximum(-above, -below), 0) ** 2
        far += np.maximum(above, below) ** 2
    return _gap(far, near)


def _gap(own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half of what is between the smallest of ``own`` and the smallest of the other
    columns in ``others``, both squared distances, and the column of the former."""
    label, rows = own.argmin(axis=1), np.arange(len(own))
    first, others = own[rows, label], others.copy()
    others[rows, label] = np.inf
    # A little less, for rounding.
    return (np.sqrt(others.min(axis=1)) - np.sqrt(first) * (1 + 1e-12)) / 2, label


def _border_points(batches: Iterator[pd.DataFrame], names, models: dict, keep: int) -> Iterator[pd.DataFrame]:
    """Per model, the ``keep`` points that lie nearest to a border, and the weights and
    sums of all others, which stay with their centres until one has moved by ``room``."""
    sums = {m: np.zeros((1 + len(mod.cols), len(mod.centers))) for m, mod in models.items()}
    # Columns: room, label, weight, features.
    loose = {m: np.zeros((0, 3 + len(mod.cols))) for m, mod in models.items()}
    rooms = dict.fromkeys(models, np.inf)
    step = max(1, CELLS // (BLOCK_POINTS * max(len(mod.centers) for mod in models.values())))

    def add(m, label, weight, values):
        for row, value in enumerate([weight, *values]):
            sums[m][row] += np.bincount(label, value, sums[m].shape[1])

    for pdf in (pdf.iloc[i : i + step] for pdf in batches for i in range(0, len(pdf), step)):
        shape = np.frombuffer(b"".join(pdf["shape"]), np.float64).reshape(len(pdf), -1)
        total, (lo, hi, mean, _) = shape[:, 0], np.split(shape[:, 1:], 4, axis=1)
        xa, weight = _unpack(pdf, len(names))
        for m, mod in models.items():
            cols = list(mod.cols)
            room, label = _room(lo[:, cols], hi[:, cols], mod.centers)
            whole = (room >= rooms[m]) & (room > 0)
            add(m, label[whole], total[whole], (mean[whole][:, cols] * total[whole, None]).T)
            open_ = np.repeat(~whole, pdf["size"].to_numpy())
            x = xa[open_][:, cols]
            dist = _sq_dist(x, mod.centers)
            found = np.concatenate([loose[m], np.column_stack([*_gap(dist, dist), weight[open_], x])])
            if len(found) > keep:
                found = found[np.argpartition(found[:, 0], keep)]
                rest = found[keep:]
                rooms[m] = min(rooms[m], rest[0, 0])
                add(m, rest[:, 1].astype(np.int64), rest[:, 2], (rest[:, 3:] * rest[:, 2:3]).T)
            loose[m] = found[:keep]
    rows = [(m, rooms[m], sums[m].tobytes(), loose[m][:, 2:].tobytes()) for m in models]
    yield pd.DataFrame(rows, columns=["model", "room", "sums", "points"])


def _steps(parts: pd.DataFrame, centers: np.ndarray, tol: float, most: int) -> tuple[np.ndarray, int, bool]:
    """Lloyd steps from ``centers`` for as long as ``parts`` tell them: the new centres,
    the number of steps, and whether the last one was within ``tol``."""
    k, d = centers.shape
    fixed = sum(np.frombuffer(b, np.float64).reshape(1 + d, k) for b in parts["sums"])
    points = np.frombuffer(b"".join(parts["points"]), np.float64).reshape(-1, 1 + d)
    weight, x, start = points[:, 0], points[:, 1:], centers
    for step in range(1, most + 1):
        label = _sq_dist(x, centers).argmin(axis=1)
        n, *sums = (row + np.bincount(label, value, k) for row, value in zip(fixed, [weight, *(x * weight[:, None]).T]))
        old, centers = centers, np.where(n[:, None] > 0, np.column_stack(sums) / np.maximum(n, 1)[:, None], centers)
        still = float(((centers - old) ** 2).sum()) <= tol
        if still or np.sqrt(((centers - start) ** 2).sum(axis=1)).max() >= parts["room"].min():
            break
    return centers, step, still


def _leaders(batches: Iterator[pd.DataFrame], names, runs: dict, seed: int, keep: int) -> Iterator[pd.DataFrame]:
    """Per run and coming draw, the ``keep`` points that lead its race by the centres chosen
    so far, and the best time of all others.

    ``runs`` maps a run number to (feature columns, chosen centres, draw id, centres wanted).
    """
    # Columns: time by the centres so far, time over distance, features.
    best = {(r, s): np.zeros((0, 2 + len(cols))) for r, (cols, chosen, _, k) in runs.items()
            for s in range(len(chosen), k if len(chosen) else 1)}
    others = dict.fromkeys(best, np.inf)
    for pdf in (pdf.iloc[i : i + 1024] for pdf in batches for i in range(0, len(pdf), 1024)):
        xa, weight = _unpack(pdf, len(names))
        ids = np.frombuffer(b"".join(pdf["ids"]), np.int64)
        far = {r: _sq_dist(xa[:, list(cols)], chosen).min(axis=1) if len(chosen) else np.ones(len(xa))
               for r, (cols, chosen, _, _) in runs.items()}
        for (r, s), found in best.items():
            cols, _, draw_id, _ = runs[r]
            time = -np.log(uniform_draw(ids, seed, draw_id, s)) / weight
            with np.errstate(divide="ignore"):
                key = np.where(far[r] > 0, time / far[r], np.inf)
            # Only those that would be kept.
            lead = np.argpartition(key, keep)[: keep + 1] if len(key) > keep else np.arange(len(key))
            lead = lead[np.isfinite(key[lead])]
            found = np.concatenate([found, np.column_stack([key[lead], time[lead], xa[lead][:, list(cols)]])])
            found = found[np.argsort(found[:, 0], kind="stable")]
            others[r, s] = min(others[r, s], found[keep, 0] if len(found) > keep else np.inf)
            best[r, s] = found[:keep]
    rows = [(r, s, others[r, s], found[:, 1:].tobytes()) for (r, s), found in best.items()]
    yield pd.DataFrame(rows, columns=["run", "step", "others", "points"])


def _draw(parts: pd.DataFrame, chosen: np.ndarray) -> np.ndarray:
    """The chosen centres and those that the leaders in ``parts`` decide."""
    for _, race in parts.groupby("step"):
        points = np.frombuffer(b"".join(race["points"]), np.float64).reshape(-1, 1 + chosen.shape[1])
        time, x = points[:, 0], points[:, 1:]
        with np.errstate(divide="ignore"):
            key = time / _sq_dist(x, chosen).min(axis=1) if len(chosen) else time
        if key.min(initial=np.inf) > race["others"].min():
            break
        # Fewer distinct points than centres: the last one is repeated.
        pick = x[key.argmin()] if np.isfinite(key.min(initial=np.inf)) else chosen[-1]
        chosen = np.vstack([chosen, pick[None, :]])
    return chosen


def _seed(frame: DataFrame, tasks: int, names, runs: dict, seed: int) -> dict:
    """The k-means++ centres of every run: each draw takes the point that wins an exponential
    race with weights equal to its rows times the squared distance to the centres before."""
    keep = -(-LEADERS // tasks)
    runs = dict(runs)
    while todo := {r: run for r, run in runs.items() if len(run[1]) < run[3]}:

        def lead(batches):
            return _leaders(batches, names, todo, seed, keep)

        def draw(parts):
            r = int(parts["run"].iloc[0])
            return pd.DataFrame({"run": [r], "chosen": [_draw(parts, todo[r][1]).tobytes()]})

        parts = frame.mapInPandas(lead, "run int, step int, others double, points binary").repartition(len(todo), "run")
        for r, chosen in parts.groupBy("run").applyInPandas(draw, "run int, chosen binary").collect():
            cols, _, draw_id, k = runs[r]
            runs[r] = (cols, np.frombuffer(bytes(chosen), np.float64).reshape(-1, len(cols)), draw_id, k)
    return {r: run[1] for r, run in runs.items()}


def _plain(centers) -> tuple:
    return tuple(tuple(float(v) for v in c) for c in centers)


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres (numbered lexicographically unless given), sizes and inertia."""

    features: tuple
    centers: tuple
    sizes: tuple = ()
    inertia: float = float("nan")
    n_iter: int = 0
    extras: dict = field(default_factory=dict, compare=False)

    @property
    def k(self) -> int:
        return len(self.centers)

    def distances(self) -> list[Column]:
        """Squared distance to each centre, as expressions."""
        out = []
        for c in self.centers:
            diffs = [column(f).cast("double") - F.lit(float(v)) for f, v in zip(self.features, c)]
            total = diffs[0] * diffs[0]
            for d in diffs[1:]:
                total = total + d * d
            out.append(total)
        return out

    def cluster_expr(self) -> Column:
        """Number of the nearest centre, ties to the lower number."""
        arr = F.array(*self.distances())
        return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")

    def min_distance_expr(self) -> Column:
        return F.sqrt(F.array_min(F.array(*self.distances())))

    def predict(self, df: DataFrame, output: str = "cluster", distance: str | None = None) -> DataFrame:
        """Add the nearest centre's number (and optionally the distance to it)."""
        cols = {output: self.cluster_expr()}
        if distance:
            cols[distance] = self.min_distance_expr()
        return df.withColumns(cols)


def inertia(df: DataFrame, model: KMeansModel) -> DataFrame:
    """One row: ``n`` rows and ``inertia``, the summed squared distance to the
    nearest centre (a plain aggregate, no shuffle of rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.array_min(F.array(*model.distances()))).cast("double").alias("inertia")
    )


def _prepare(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, int, int, dict]:
    """Persist the distinct points in blocks; reject missing features, and return the
    number of tasks that hold the blocks, that of rows, and each feature's population variance."""
    rows = df.select(*[column(f).cast("double").alias(f) for f in names])
    missing = F.lit(False)
    for f in names:
        missing = missing | F.col(f).isNull() | F.isnan(F.col(f))
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("bad"),
        F.approx_count_distinct(F.xxhash64(*names)).alias("points"),
        *[F.var_pop(F.col(f)).alias(f"v{i}") for i, f in enumerate(names)],
    ).first()
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} rows have missing features")
    points = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("weight")).withColumn("point", F.xxhash64(*names))
    # Every pass reads the points, so they are dealt evenly, to no more tasks than they are worth.
    tasks = int(stats["points"]) // TASK_POINTS + 1
    pack = lambda batches: _pack(batches, names)
    blocks = points.repartition(tasks, "point").mapInPandas(pack, "size int, shape binary, points binary, ids binary")
    points = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    return points, tasks, int(stats["n"]), {f: float(stats[f"v{i}"] or 0.0) for i, f in enumerate(names)}


def _run_lloyd(frame, tasks: int, names, starts: dict, max_iter: int, tols: dict) -> tuple[dict, dict]:
    """Advance every model together until each converges; returns final
    models and iteration counts."""
    models = dict(starts)
    iters = dict.fromkeys(starts, 0)
    active = set(starts) if max_iter > 0 else set()
    while active:
        running = {m: (models[m], tols[m], max_iter - iters[m]) for m in active}
        keep = -(-min(BORDER_POINTS, ALL_BORDER_POINTS // len(active)) // tasks)

        def borders(batches):
            return _border_points(batches, names, {m: mod for m, (mod, _, _) in running.items()}, keep)

        def advance(parts):
            m = int(parts["model"].iloc[0])
            mod, tol, most = running[m]
            centers, steps, still = _steps(parts, mod.centers, tol, most)
            return pd.DataFrame({"model": [m], "centers": [centers.tobytes()], "steps": [steps], "still": [still]})

        parts = frame.mapInPandas(borders, "model int, room double, sums binary, points binary").repartition(len(active), "model")
        for m, centers, steps, still in parts.groupBy("model").applyInPandas(
                advance, "model int, centers binary, steps int, still boolean").collect():
            models[m] = _Model(models[m].cols, np.frombuffer(bytes(centers), np.float64).reshape(models[m].centers.shape))
            iters[m] += steps
            if still or iters[m] >= max_iter:
                active.discard(m)
    return models, iters


@dataclass(frozen=True)
class FitSpec:
    """One family of fits: a label, its feature columns and its k values."""

    label: str
    features: tuple
    ks: tuple


def fit_specs(
    df: DataFrame,
    specs: Sequence[FitSpec],
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
    tol: float = 1e-4,
    settle: bool = True,
    still: float = STILL,
) -> dict[tuple[str, int], KMeansModel]:
    """Best-of-``n_init`` k-means++ / Lloyd fits for every spec and k, all
    sharing each scan. Returns ``{(label, k): model}``.

    Without ``settle`` the best fits stop at ``tol`` as well, which is enough
    where only the inertia counts. Otherwise they stop at ``still``; where most points
    differ, the last few change cluster for hundreds of passes before the centres
    stand still by its default.
    """
    names: list[str] = []
    for sp in specs:
        for f in sp.features:
            if f not in names:
                names.append(f)
    frame, tasks, n, variances = _prepare(df, names)
    try:
        kmax = max(max(sp.ks) for sp in specs)
        if n < kmax:
            raise ValueError(f"{n} rows cannot make {kmax} clusters")
        # One seeding run per (spec, restart), each drawing up to its largest k.
        runs = {}
        for si, sp in enumerate(specs):
            cols = tuple(names.index(f) for f in sp.features)
            for r in range(n_init):
                runs[si * n_init + r] = (cols, np.zeros((0, len(cols))), r, max(sp.ks))
        seeds = _seed(frame, tasks, names, runs, seed)
        starts, index, tols, rest = {}, {}, {}, {}
        for si, sp in enumerate(specs):
            variance = float(np.mean([variances[f] for f in sp.features]))
            for k in sp.ks:
                for r in range(n_init):
                    m = len(starts)
                    cols, chosen = runs[si * n_init + r][0], seeds[si * n_init + r]
                    starts[m] = _Model(cols, chosen[:k].copy())
                    index[m] = (sp, k, r)
                    tols[m], rest[m] = tol * variance, still * variance
        models, iters = _run_lloyd(frame, tasks, names, starts, max_iter, tols)
        costs = {m: float(cost.sum()) for m, (_, _, cost) in _lloyd_pass(frame, names, models).items()}
        chosen: dict[tuple[str, int], int] = {}
        for m in sorted(costs, key=costs.get):
            chosen.setdefault((index[m][0].label, index[m][1]), m)
        best = {m: models[m] for m in chosen.values()}
        if settle:
            best, more = _run_lloyd(frame, tasks, names, best, max_iter, rest)
            iters |= {m: iters[m] + more[m] for m in more}
        best = {m: _Model(mod.cols, np.array(sorted(map(tuple, mod.centers)))) for m, mod in best.items()}
        final = _lloyd_pass(frame, names, best)
        return {
            key: KMeansModel(tuple(index[m][0].features), _plain(best[m].centers), tuple(int(v) for v in final[m][0]),
                             float(final[m][2].sum()), iters[m], {"run": index[m][2]})
            for key, m in chosen.items()
        }
    finally:
        frame.unpersist()


def fit_kmeans_many(df: DataFrame, features: Sequence[str], ks: Sequence[int], **kw) -> dict[int, KMeansModel]:
    """Best-of-``n_init`` k-means for every k in ``ks``, sharing every scan."""
    fits = fit_specs(df, [FitSpec("", tuple(features), tuple(sorted(set(int(k) for k in ks))))], **kw)
    return {k: m for (_, k), m in fits.items()}


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, **kw) -> KMeansModel:
    """Best-of-``n_init`` k-means++ / Lloyd fit, centres numbered lexicographically."""
    return fit_kmeans_many(df, features, [k], **kw)[k]


def lloyd_from(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]],
               max_iter: int = 300) -> KMeansModel:
    """Lloyd steps from given centres until they stand still (or ``max_iter``);
    an empty cluster keeps its centre; numbering is kept."""
    names = list(features)
    frame, tasks, _, variances = _prepare(df, names)
    try:
        start = {0: _Model(tuple(range(len(names))), np.array(centers, dtype=np.float64))}
        models, iters = _run_lloyd(frame, tasks, names, start, max_iter, {0: STILL * float(np.mean(list(variances.values())))})
        n, _, cost = _lloyd_pass(frame, names, models)[0]
        return KMeansModel(tuple(names), _plain(models[0].centers), tuple(int(v) for v in n), float(cost.sum()), iters[0])
    finally:
        frame.unpersist()


def elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 12), **kw) -> DataFrame:
    """``k, inertia`` of the best fit for every k."""
    models = fit_kmeans_many(df, features, ks, settle=False, **kw)
    rows = [(k, float(models[k].inertia)) for k in sorted(models)]
    return df.sparkSession.createDataFrame(rows, "k int, inertia double")
