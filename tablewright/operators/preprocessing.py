"""Splitting, one-hot encoding and scaling.

Everything that learns from data has a ``fit`` returning a small immutable
model whose ``transform`` is a single projection, so a model fitted on train
rows applies unchanged to validate, test or new data.
"""

from __future__ import annotations

import math
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.missing import column, present_double, quote

SPLIT_BUCKET_CHARS = 4  # hex characters of the hash that name a bucket (65,536 buckets)


def split_sizes(n: int, test_size: float = 0.2, validate_size: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) sizes: test = ceil(test_size * n), validate =
    ceil(validate_size * (n - test)), train the rest."""
    test = math.ceil(test_size * n)
    validate = math.ceil(validate_size * (n - test))
    return n - test - validate, validate, test


def split_order_key(key: Sequence[str], seed: int) -> Column:
    """Seeded, partition-independent random order: md5 of ``'<seed>:<key>'``."""
    parts = [F.lit(str(seed))]
    for k in key:
        parts += [F.lit(":"), column(k).cast("string")]
    return F.md5(F.concat(*parts))


def split_three_way(
    df: DataFrame,
    key: Sequence[str],
    seed: int = 123,
    test_size: float = 0.2,
    validate_size: float = 0.3,
    label: str = "split",
) -> DataFrame:
    """Label every row ``test``, ``validate`` or ``train`` with exact sizes.

    Rows are ranked by a seeded hash of their (unique) key: the first ``test``
    rows go to test, the next ``validate`` rows to validate. Instead of a
    global sort, rows are counted per hash-prefix bucket (a small aggregate);
    only the at most two buckets that hold a cut point are ranked with a
    window, and every other row is labelled by a projection.
    """
    h = split_order_key(key, seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, SPLIT_BUCKET_CHARS))
    counts = sorted((r["_b"], r["n"]) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    _, n_validate, n_test = split_sizes(n, test_size, validate_size)
    cuts = [n_test, n_test + n_validate]
    # The bucket holding the first rank after each cut, and the rank its rows start at.
    boundary: dict[str, int] = {}
    cut_bucket: list[str | None] = []
    before = 0
    for b, c in counts:
        for cut in cuts:
            if before <= cut < before + c:
                boundary[b] = before
        before += c
    for cut in cuts:
        cut_bucket.append(next((b for b in boundary if boundary[b] <= cut < boundary[b] + dict(counts)[b]), None))

    def label_at(rank: Column) -> Column:
        return F.when(rank < cuts[0], "test").when(rank < cuts[1], "validate").otherwise("train")

    def label_of_bucket(b: Column) -> Column:
        # Buckets before the first cut's bucket are test, between the two are
        # validate, after the second are train (hash prefixes sort like ranks).
        b0, b1 = cut_bucket
        expr = F.when(F.lit(b0 is not None) & (b < F.lit(b0 or "")), "test") if b0 is not None else F.when(
            F.lit(True), "test")
        if b1 is not None:
            expr = expr.when(b < F.lit(b1), "validate")
        elif b0 is not None:
            expr = expr.when(F.lit(True), "validate")
        return expr.otherwise("train")

    cols = [column(c) for c in df.columns]
    names = list(boundary)
    whole = keyed.filter(~F.col("_b").isin(names)) if names else keyed
    whole = whole.select(*cols, label_of_bucket(F.col("_b")).alias(label))
    if not names:
        return whole
    w = Window.partitionBy("_b").orderBy("_h")
    offset = F.create_map(*[x for b in names for x in (F.lit(b), F.lit(boundary[b]))])
    edge = keyed.filter(F.col("_b").isin(names)).withColumn(
        "_r", F.element_at(offset, F.col("_b")) + F.row_number().over(w) - 1
    )
    return whole.unionByName(edge.select(*cols, label_at(F.col("_r")).alias(label)))


@dataclass(frozen=True)
class OneHotModel:
    """Sorted categories per column; the first is dropped when ``drop_first``.

    ``taken`` holds the names of the table's own columns.
    """

    categories: dict
    drop_first: bool = True
    prefix: bool = False
    taken: tuple = ()

    def output_names(self) -> dict[str, list[tuple[str, object]]]:
        """``(column name, category)`` pairs per encoded column.

        A name that is already taken, ignoring case as Spark does, gets the
        first free suffix of ``_2``, ``_3`` and so on.
        """
        used = {name.lower() for name in self.taken}

        def free(name: str) -> str:
            options = itertools.chain([name], (f"{name}_{i}" for i in itertools.count(2)))
            chosen = next(x for x in options if x.lower() not in used)
            used.add(chosen.lower())
            return chosen

        out = {}
        for c, cats in self.categories.items():
            kept = cats[1:] if self.drop_first else cats
            out[c] = [(free(f"{c}_{v}" if self.prefix else str(v)), v) for v in kept]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column per kept category; missing or unseen values give 0."""
        adds = {}
        for c, pairs in self.output_names().items():
            for name, v in pairs:
                adds[name] = column(c).eqNullSafe(F.lit(v)).cast("int")
        return df.select(*[column(c) for c in df.columns], *[e.alias(n) for n, e in adds.items()])


def fit_one_hot(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    prefix: bool = False,
    categories: dict | None = None,
) -> OneHotModel:
    """Fit sorted distinct non-null values per column.

    Output columns are named after the bare value, as pandas does; pass
    ``prefix=True`` for ``<column>_<value>``. Every value becomes a column, so
    the values have to reach the driver as names.
    """
    cats = dict(categories or {})
    for c in columns:
        if c in cats:
            continue
        vals = df.select(column(c).alias("v")).filter(F.col("v").isNotNull()).distinct().collect()
        cats[c] = sorted(r["v"] for r in vals)
    return OneHotModel(cats, drop_first, prefix, tuple(df.columns))


@dataclass(frozen=True)
class MinMaxModel:
    """Fitted minimum and range per column; a zero range is replaced by 1."""

    mins: dict
    ranges: dict
    suffix: str = "_scaled"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{c}{self.suffix}": (present_double(df, c) - F.lit(self.mins[c])) / F.lit(self.ranges[c])
                for c in self.mins
            }
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.col(quote(f"{c}{self.suffix}")) * F.lit(self.ranges[c]) + F.lit(self.mins[c]) for c in self.mins}
        )


def fit_min_max(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> MinMaxModel:
    """Fit min and max over ``df`` (one aggregate); no clipping on transform."""
    row = df.agg(
        *[F.min(present_double(df, c)).alias(f"l{i}") for i, c in enumerate(columns)],
        *[F.max(present_double(df, c)).alias(f"h{i}") for i, c in enumerate(columns)],
    ).first()
    mins, ranges = {}, {}
    for i, c in enumerate(columns):
        lo, hi = row[f"l{i}"], row[f"h{i}"]
        if lo is None:
            raise ValueError(f"{c} has no values to fit")
        mins[c] = float(lo)
        ranges[c] = float(hi - lo) if hi != lo else 1.0
    return MinMaxModel(mins, ranges, suffix)


@dataclass(frozen=True)
class StandardModel:
    """Fitted mean and population deviation per column; a zero deviation is 1."""

    means: dict
    scales: dict

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns(
            {f"{c}{suffix}": (present_double(df, c) - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in self.means}
        )

    def inverse(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns(
            {c: F.col(quote(f"{c}{suffix}")) * F.lit(self.scales[c]) + F.lit(self.means[c]) for c in self.means}
        )

    def as_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.means[c], self.scales[c]) for c in self.means]


def fit_standard(df: DataFrame, columns: Sequence[str]) -> StandardModel:
    """Fit mean and population standard deviation in one aggregate."""
    row = df.agg(
        *[F.avg(present_double(df, c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(present_double(df, c)).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    means, scales = {}, {}
    for i, c in enumerate(columns):
        if row[f"m{i}"] is None:
            raise ValueError(f"{c} has no values to fit")
        means[c] = float(row[f"m{i}"])
        s = float(row[f"s{i}"])
        scales[c] = s if s != 0 else 1.0
    return StandardModel(means, scales)
