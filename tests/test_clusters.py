"""Clusterings against NumPy: centres are member means, counts add up, fits are as good as others."""

import os

import numpy as np
import pytest

from tablewright.plans import customers, flowers, jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def people(spark, tables_dir):
    return customers.shoppers(spark, tables_dir).toPandas()


def nearest(points, centres):
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def inertia(points, labels):
    return sum(((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum() for c in np.unique(labels))


def best_inertia(points, k, starts=10):
    """Plain Lloyd steps from random rows."""
    rng, found = np.random.default_rng(0), []
    for _ in range(starts):
        centres, before = points[rng.choice(len(points), k, replace=False)], None
        for _ in range(100):
            labels = nearest(points, centres)
            if before is not None and (labels == before).all():
                break
            centres = np.array([points[labels == c].mean(axis=0) if (labels == c).any() else centres[c] for c in range(k)])
            before = labels
        found.append(inertia(points, labels))
    return min(found)


def assert_means(points, labels, centres):
    for c, centre in enumerate(centres):
        assert np.allclose(points[labels == c].mean(axis=0), centre, rtol=0, atol=1e-9)


def test_centroids_are_means(spark, tables_dir, people):
    rows = customers.kmeans_centroids(spark, tables_dir).toPandas()
    points, centres = people[["age", "spending_score"]].to_numpy(float), rows[["age", "spending_score"]].to_numpy()
    labels = nearest(points, centres)
    assert_means(points, labels, centres)
    assert rows["n"].tolist() == np.bincount(labels).tolist()
    assert inertia(points, labels) <= 1.01 * best_inertia(points, 4)


def test_sweep_is_as_good_as_independent_fits(spark, tables_dir, people):
    points = people[["age", "spending_score"]].to_numpy(float)
    for r in customers.kmeans_elbow(spark, tables_dir).where("k in (3, 6, 11)").collect():
        assert r.inertia <= 1.01 * best_inertia(points, r.k)


def test_given_centres_move_until_no_shopper_changes(spark, tables_dir, people):
    rows = customers.kmeans_lloyd(spark, tables_dir).orderBy("cluster").toPandas()
    points, centres = people[["age", "spending_score"]].to_numpy(float), np.array(customers.GIVEN_CENTRES)
    for _ in range(300):
        labels = nearest(points, centres)
        moved = np.array([points[labels == c].mean(axis=0) for c in range(4)])
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    assert np.allclose(rows[["age", "spending_score"]], centres) and rows["n"].tolist() == np.bincount(labels).tolist()
    assert np.isclose(rows["inertia"][0], inertia(points, labels))


def test_clusters_are_delivered_with_centres_and_scaler(spark, tables_dir, people, tmp_path):
    jobs.run(spark, "create_cluster", tables_dir, str(tmp_path))
    rows, centres, scaler = (spark.read.parquet(str(tmp_path / t)).toPandas() for t in ("shoppers", "centres", "scaler"))
    labels = rows["cluster"].str.removeprefix("cluster_").astype(int).to_numpy()
    centres = centres.sort_values("cluster")[["age", "spending_score"]].to_numpy()
    assert len(rows) == len(people)
    assert_means(rows[["age", "spending_score"]].to_numpy(float), labels, centres)
    for r in scaler.itertuples():
        assert np.isclose(r.mean, people[r.column_name].mean()) and np.isclose(r.deviation, people[r.column_name].std(ddof=0))
        assert np.allclose(rows[f"{r.column_name}_scaled"] * r.deviation + r.mean, rows[r.column_name])
    overlay = customers.cluster_overlay(spark, tables_dir).toPandas()
    assert overlay.groupby("cluster")["n"].sum().tolist() == np.bincount(labels).tolist()
    assert np.allclose(overlay.groupby("cluster")[["centre_age", "centre_score"]].first(), centres)


def test_segments_are_delivered_with_the_sweep(spark, tables_dir, people, tmp_path):
    jobs.run(spark, "segment_customers", tables_dir, str(tmp_path))
    segments, sweep = (spark.read.parquet(str(tmp_path / t)).toPandas() for t in ("segments", "elbow"))
    assert sorted(sweep["k"]) == list(range(2, 12))
    agreement = customers.cluster_agreement(spark, tables_dir).toPandas()
    sizes = {"raw": agreement.groupby("cluster")["n"].sum(), "scaled": agreement.groupby("cluster_scaled")["n"].sum()}
    for scaling, rows in segments.groupby("scaling"):
        assert sorted(rows["n"]) == sorted(sizes[scaling]) and rows["n"].sum() == len(people)
        mean = (rows["annual_income"] * rows["n"]).sum() / len(people)
        assert np.isclose(mean, people["annual_income"].mean())


def test_species_are_spread_over_clusters(spark, tables_dir):
    spread = flowers.cluster_vs_label(spark, tables_dir).toPandas()
    species = flowers.blooms(spark, tables_dir).toPandas()["species"].value_counts()
    assert spread.groupby("species")["n"].sum().to_dict() == species.to_dict()
    assert np.allclose(spread.groupby("species")["share"].sum(), 1)
    both = flowers.cluster_measurements(spark, tables_dir).toPandas()
    assert all(rows.groupby("species")["n"].sum().to_dict() == species.to_dict() for _, rows in both.groupby("model"))
    scaled, model = flowers.scaled_fit(flowers.blooms(spark, tables_dir), ("sepal_width", "petal_width"))
    points = scaled.select("sepal_width_z", "petal_width_z").toPandas().to_numpy()
    assert_means(points, nearest(points, np.array(model.centers)), model.centers)
    assert model.inertia <= 1.01 * best_inertia(points, 3)
