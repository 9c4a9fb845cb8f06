"""Stored and streamed sales: merges, stops and restarts. All sales here are made up for the tests."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tablewright.plans.sales import LatestSalesTable
from tablewright.sources.manifest import Manifests
from tablewright.streaming import sales as streams

SALES = "id bigint, parcelid bigint, logerror double, transactiondate date"


@pytest.fixture(autouse=True)
def no_markers(spark):
    """Some clusters write no ``_SUCCESS`` files."""
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark._jsc.hadoopConfiguration()
    conf.set(key, "false")
    yield
    conf.unset(key)


def made_up(n, seed=1):
    rng = random.Random(seed)
    day = lambda: rng.choice([None, *(datetime.date(2017, m, 1 + m) for m in range(1, 13))])
    rows = [(i, rng.choice([7, rng.randint(1, 40)]), rng.uniform(-1, 1), day()) for i in range(n)]
    return rows + rng.choices(rows, k=n // 5)


def latest(rows):
    best = {}
    for r in rows:
        key = (r[3] is None, r[3] or datetime.date.min, r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, (r[1], r[0], r[2], r[3]))
    return sorted(v for _, v in best.values())


def test_merges_in_any_order(spark, tmp_path):
    rows = made_up(300)
    table = LatestSalesTable(spark, str(tmp_path / "t"), buckets=8)
    assert table.current().count() == 0
    for part in (rows[200:], rows[:120], rows[200:], [], rows[120:200]):
        table.merge(spark.createDataFrame(part, SALES))
    assert sorted(map(tuple, table.current().collect())) == latest(rows)


def test_a_merge_touches_only_its_buckets(spark, tmp_path):
    table = LatestSalesTable(spark, str(tmp_path / "t"), buckets=8)
    table.merge(spark.createDataFrame(made_up(300), SALES))
    before = set(table.current().inputFiles())
    late = (1000, 7, 0.5, None)
    table.merge(spark.createDataFrame([late], SALES))
    after = set(table.current().inputFiles())
    assert len(before - after) == len(after - before) == 1
    assert table.current().where("parcelid = 7").first()["id"] == 1000
    # What the table left behind can go, and nothing else is listed.
    (unused,) = table.unused()
    assert all(f.split(str(tmp_path))[1].startswith(unused.split(str(tmp_path))[1]) for f in before - after)


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    rows = made_up(100)
    table = LatestSalesTable(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame(rows[:50], SALES))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Manifests, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(spark.createDataFrame(rows[50:], SALES))
    assert sorted(map(tuple, table.current().collect())) == latest(rows[:50])
    table.merge(spark.createDataFrame(rows[50:], SALES))
    assert sorted(map(tuple, table.current().collect())) == latest(rows)


def expected_errors(rows):
    groups = {}
    for _, parcel, error, day in {r[0]: r for r in rows}.values():
        county = {0: "Los Angeles", 1: "Orange"}.get(parcel % 3) if parcel <= 30 else None
        groups.setdefault((county, day and day.replace(day=1)), []).append(error)
    means = lambda e: (len(e), sum(e) / len(e), sum(map(abs, e)) / len(e))
    return {k: pytest.approx(means(e)) for k, e in groups.items()}


def test_streams_go_on_after_a_stop_with_new_files(spark, tmp_path, monkeypatch):
    rows = made_up(400, seed=2)
    feed, result, best = str(tmp_path / "feed"), str(tmp_path / "errors"), str(tmp_path / "best")
    land = lambda part: spark.createDataFrame(part, SALES).coalesce(1).write.mode("append").parquet(feed)
    parcels = spark.range(1, 31).select(F.col("id").alias("parcelid"), F.element_at(F.array(*map(F.lit, (6037, 6059, 1))), (F.col("id") % 3 + 1).cast("int")).alias("fips"))
    errors = lambda: streams.run_available(streams.start_errors(spark, feed, parcels, result, str(tmp_path / "c1"), max_files_per_trigger=1))
    read = lambda: {r[:2]: tuple(r[2:]) for r in streams.read_errors(spark, result).collect()}
    land(rows[:150])
    land(rows[100:250])
    errors()
    assert read() == expected_errors(rows[:250])
    streams.run_available(streams.start_latest(spark, feed, best, str(tmp_path / "c2")))

    # A stop after the sums were committed, but before the stream noted it: the batch is replayed.
    land(rows[240:])
    commit = Manifests.commit

    def commit_and_stop(self, state):
        commit(self, state)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Manifests, "commit", commit_and_stop)
        with pytest.raises(Exception, match="stopped"):
            errors()
    land(rows[:10])
    errors()
    assert read() == expected_errors(rows)
    streams.run_available(streams.start_latest(spark, feed, best, str(tmp_path / "c2")))
    assert sorted(map(tuple, streams.read_latest(spark, best).collect())) == latest(rows)
