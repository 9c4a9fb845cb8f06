"""Sums of k-means passes over blocks against the nearest centre of every point."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import kmeans


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_blocks_add_up_to_their_points(monkeypatch, spread):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, spread, (3000, 3)) for c in (0, 4, 9)])
    x[:50] = x[0]
    frame = pd.DataFrame(x, columns=list("abc")).assign(weight=rng.integers(1, 5, len(x)), point=np.arange(len(x)))
    blocks = pd.concat(kmeans._pack([frame.iloc[:5000], frame.iloc[5000:], frame.iloc[:0]], "abc"))
    assert sorted(np.frombuffer(b"".join(blocks["ids"]), np.int64)) == list(range(len(x)))
    # Models of unlike features and sizes; two centres are equal, so ties go to the first.
    centres = {m: x[rng.choice(len(x), 4, replace=False)] for m in range(6)}
    centres[0][3] = centres[0][1]
    cols = {m: (0, 1, 2) if m < 4 else (2, 0) for m in centres}
    models = {m: kmeans._Model(cols[m], c[:, : len(cols[m])]) for m, c in centres.items()}
    settled = []
    plain = kmeans._settled
    monkeypatch.setattr(kmeans, "_settled", lambda *a: settled.append(plain(*a)) or settled[-1])
    (found,) = kmeans._partial_sums([blocks], "abc", models)
    found = found.set_index(["model", "cluster"])
    for m, model in models.items():
        own = x[:, list(model.cols)]
        dist = ((own[:, None] - model.centers) ** 2).sum(axis=2)
        label, w = dist.argmin(axis=1), frame["weight"].to_numpy()
        for c in range(4):
            here = label == c
            sums = [w[here].sum(), (dist[here, c] * w[here]).sum(), *(w[here] @ own[here])]
            assert np.allclose(found.loc[(m, c)].to_numpy()[: len(sums)], sums)
    share = np.mean(np.concatenate([one.ravel() for one, _ in settled]))
    assert share > 0.3


@pytest.fixture(scope="module")
def parts():
    """Blocks of made-up points, as two tasks hold them, with all points and their weights."""
    rng = np.random.default_rng(2)
    x = rng.normal(rng.choice([0, 3, 5], (4000, 1)), 1.0, (4000, 2))
    frame = pd.DataFrame(x, columns=list("ab")).assign(weight=rng.integers(1, 4, len(x)), point=rng.integers(0, 1 << 60, len(x)))
    return [pd.concat(kmeans._pack([half], "ab")) for half in (frame.iloc[:2500], frame.iloc[2500:])], frame


@pytest.mark.parametrize("keep, most_passes", [(5000, 1), (300, 25)])
def test_border_points_give_the_steps_of_full_passes(parts, keep, most_passes):
    blocks, frame = parts
    x, w = frame[["a", "b"]].to_numpy(), frame["weight"].to_numpy()
    found = plain = x[:5]
    steps = passes = 0
    still = False
    while not still:
        models = {7: kmeans._Model((0, 1), found)}
        sent = pd.concat([p for b in blocks for p in kmeans._border_points([b], "ab", models, keep)])
        found, more, still = kmeans._steps(sent, found, 1e-20, 300)
        steps, passes = steps + more, passes + 1
        for _ in range(more):
            label = ((x[:, None] - plain) ** 2).sum(axis=2).argmin(axis=1)
            plain = np.array([np.average(x[label == c], axis=0, weights=w[label == c]) for c in range(5)])
        assert np.allclose(found, plain, rtol=0, atol=1e-9)
    assert steps > 25 and passes <= most_passes


def test_leaders_decide_the_draws_of_single_races(parts):
    blocks, frame = parts
    x, w, ids = frame[["a", "b"]].to_numpy(), frame["weight"].to_numpy(), frame["point"].to_numpy()
    plain = np.zeros((0, 2))
    for step in range(6):
        far = ((x[:, None] - plain) ** 2).sum(axis=2).min(axis=1) if step else np.ones(len(x))
        with np.errstate(divide="ignore"):
            plain = np.vstack([plain, x[(-np.log(kmeans.uniform_draw(ids, 42, 3, step)) / (w * far)).argmin()]])
    for keep in (1, 200):
        chosen, passes = np.zeros((0, 2)), 0
        while len(chosen) < 6:
            runs = {0: ((0, 1), chosen, 3, 6)}
            chosen = kmeans._draw(pd.concat([p for b in blocks for p in kmeans._leaders([b], "ab", runs, 42, keep)]), chosen)
            passes += 1
        assert np.array_equal(chosen, plain) and (keep == 1 or passes == 2)


def test_few_points_make_few_tasks(spark):
    df = spark.range(5000).selectExpr("id % 70 AS a", "id % 9 AS b")
    frame, tasks, n, _ = kmeans._prepare(df, ["a", "b"])
    assert (frame.rdd.getNumPartitions(), tasks, n) == (1, 1, 5000)
    frame.unpersist()
