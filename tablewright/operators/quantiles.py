"""Exact and approximate quantiles that scale with the data.

Exact quantiles interpolate linearly at position ``p * (n - 1)`` among the
``n`` sorted non-missing values. Spark's exact ``percentile`` keeps every
distinct value of a group in one final task, and ``percentile_approx`` /
``DataFrame.summary`` are not exact. Here the two are combined:

1. one aggregate gives ``n``, the extremes and a bounded-error sketch per
   (group, column); the sketch brackets each target rank within a slice of
   about ``4 * n / accuracy`` values;
2. one pass counts the values below each bracket and the count of every
   distinct value inside it;
3. while a bracket may hold more distinct values than one task should walk, they
   are cut into slices of similar size, and only the slices that hold a target
   rank are kept;
4. a window over each (group, column, p) bracket, which holds only the
   bracket's distinct values, walks the running count to the target ranks.

The first bracket holds about ``4 / accuracy`` of a column's rows, and each
narrowing leaves a small part of that, so no window partition grows with the table.
The bracket is checked: if a sketch ever missed its bound the query fails rather
than return a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.missing import quote, sql_double, sql_literal
from tablewright.session import materialize

DEFAULT_ACCURACY = 10_000
# Parts into which the distinct values of one group are dealt.
GROUP_PARTS = 32
# Distinct values that one task may walk.
WALKED_VALUES = 200_000
# Slices into which a narrowing cuts a bracket.
SLICES = 100


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., column_name, value)`` for every non-missing value of ``columns``,
    as double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = ", ".join(
        f"struct({sql_literal(c)} AS column_name, {sql_double(c, types[c])} AS value)" for c in columns
    )
    df = df.select(*[quote(c) for c in dict.fromkeys([*by, *columns])])
    return df.selectExpr(*[quote(b) for b in by], f"inline(array({cells}))").where("value IS NOT NULL")


def _narrowings(values: float) -> int:
    """How often a bracket of so many values is to be narrowed. At most two slices
    are left each time, and slices may be somewhat uneven."""
    rounds = 0
    while values > WALKED_VALUES:
        values, rounds = values * 4 / SLICES, rounds + 1
    return rounds


def _narrow(inside: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each bracket whose slice holds a target rank.

    ``inside`` has a row with count ``c`` for every distinct value ``v`` and one without
    ``v`` for all values below. Slices below the target join that row; those above go.
    """
    cuts = [i / SLICES for i in range(1, SLICES)]
    slices = inside.groupBy(*keys).agg(F.percentile_approx("v", cuts, 10 * SLICES).alias("_cuts"))
    number = "CASE WHEN v IS NULL THEN -1 ELSE size(filter(_cuts, x -> x < v)) END AS _slice"
    sliced = inside.join(slices, list(keys)).selectExpr(*map(quote, inside.columns), number)
    up_to = Window.partitionBy(*keys).orderBy("_slice")
    sums = sliced.groupBy(*keys, "_slice").agg(F.sum("c").alias("c"), F.first("r_lo").alias("r_lo"), F.first("r_hi").alias("r_hi"))
    sums = sums.withColumn("cum", F.sum("c").over(up_to))
    wanted = sums.groupBy(*keys).agg(F.min(F.expr("CASE WHEN cum > r_lo THEN _slice END")).alias("_first"),
                                     F.min(F.expr("CASE WHEN cum > r_hi THEN _slice END")).alias("_last"))
    others = [c for c in inside.columns if c not in (*keys, "v", "c")]
    kept = sliced.join(wanted, list(keys)).where("_slice <= _last")
    kept = kept.withColumn("v", F.expr("CASE WHEN _slice >= _first THEN v END"))
    return kept.groupBy(*keys, *others, "v").agg(F.sum("c").alias("c"))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    with_moments: bool = False,
) -> DataFrame:
    """Exact interpolated quantiles: ``(by..., column_name, p, n, value)``.

    One row per (group, column, p) for every group and column holding at
    least one value. ``with_moments`` adds ``mean``, ``std`` (sample), ``min`` and
    ``max`` from the same first pass.
    """
    by = list(by)
    keys = [*by, "column_name"]
    qkeys = [quote(k) for k in keys]
    probs = [float(p) for p in probs]
    delta = 2.0 / accuracy
    small = 2 * accuracy
    edge_probs = sorted({min(1.0, max(0.0, p + s * delta)) for p in probs for s in (-1, 1)})
    idx = {q: i for i, q in enumerate(edge_probs)}

    values = long_values(df, columns, by)
    stats = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile_approx("value", edge_probs, accuracy).alias("sketch"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    targets = []
    for p in probs:
        q_lo, q_hi = max(0.0, p - delta), min(1.0, p + delta)
        lo = "vmin" if q_lo <= 0.0 else f"CASE WHEN n <= {small} THEN vmin ELSE sketch[{idx[q_lo]}] END"
        hi = "vmax" if q_hi >= 1.0 else f"CASE WHEN n <= {small} THEN vmax ELSE sketch[{idx[q_hi]}] END"
        targets.append(f"struct({p!r}D AS p, {lo} AS lo, {hi} AS hi)")
    brackets = stats.selectExpr(*[quote(k) for k in keys], "n", "mean", "std", "vmin", "vmax",
                                f"inline(array({', '.join(targets)}))")
    brackets = brackets.selectExpr(
        "*", "floor(p * (n - 1)) AS r_lo", "ceil(p * (n - 1)) AS r_hi", "p * (n - 1) - floor(p * (n - 1)) AS frac"
    )
    match = keys
    if by:
        # Equal values of a group are counted before they travel, and the group's
        # brackets are met in several parts, so a large group is spread over tasks.
        match = [*keys, "part"]
        part = F.pmod(F.xxhash64("value"), F.lit(GROUP_PARTS)).cast("int").alias("part")
        values = values.groupBy(*keys, "value").agg(F.count("*").alias("c")).select("*", part)
        brackets = brackets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    else:
        # One row per column and probability.
        values, brackets = values.withColumn("c", F.lit(1).cast("long")), F.broadcast(brackets)

    # Values below a bracket collapse into one null-valued group per bracket
    # before the shuffle; only the bracket's distinct values travel.
    inside = (
        values.join(brackets, match)
        .where("value <= hi")
        .selectExpr(*qkeys, "p", "n", "r_lo", "r_hi", "frac", "mean", "std", "vmin", "vmax",
                    "CASE WHEN value >= lo THEN value END AS v", "c")
        .groupBy(*keys, "p", "n", "r_lo", "r_hi", "frac", "mean", "std", "vmin", "vmax", "v")
        .agg(F.sum("c").alias("c"))
    )
    for _ in range(_narrowings(df.count() * 2 * delta)):
        # Each narrowing reads its brackets three times.
        inside = _narrow(materialize(inside), [*keys, "p"])
    w = Window.partitionBy(*keys, "p").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = inside.withColumn("cum", F.sum("c").over(w)).groupBy(*keys, "p").agg(
        F.expr("coalesce(max(CASE WHEN v IS NULL THEN cum END), 0)").alias("below"),
        F.expr("min(CASE WHEN v IS NOT NULL AND cum >= r_lo + 1 THEN v END)").alias("lower"),
        F.expr("min(CASE WHEN v IS NOT NULL AND cum >= r_hi + 1 THEN v END)").alias("upper"),
        F.first("r_lo").alias("r_lo"),
        F.first("n").alias("n"),
        F.first("frac").alias("frac"),
        F.first("mean").alias("mean"),
        F.first("std").alias("std"),
        F.first("vmin").alias("min"),
        F.first("vmax").alias("max"),
    )
    return picked.selectExpr(
        *qkeys,
        "p",
        "n",
        *(["mean", "std", "min", "max"] if with_moments else []),
        "CAST(CASE WHEN below <= r_lo AND lower IS NOT NULL AND upper IS NOT NULL "
        "THEN lower + (upper - lower) * frac "
        "ELSE raise_error('quantile bracket missed its rank') END AS DOUBLE) AS value",
    )


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float], **kw) -> DataFrame:
    """``(column_name, p, value)`` for every column and p, value null for a
    column without values."""
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], "column_name string, p double"
    )
    q = exact_quantiles(df, columns, probs, **kw).select("column_name", "p", "value")
    return F.broadcast(grid).join(q, ["column_name", "p"], "left")


def wide_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (), **kw
) -> DataFrame:
    """One row per (group, column) with one column per probability, named by ``names``."""
    q = exact_quantiles(df, columns, probs, by=by, **kw)
    keys = [*by, "column_name"]
    extra = [F.first(c).alias(c) for c in ("mean", "std", "min", "max") if c in q.columns]
    return q.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *extra,
        *[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(nm) for p, nm in zip(probs, names)],
    )


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, q1, median, q3`` of every column, null where it has no values."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    quartiles = wide_quantiles(df, columns, (0.25, 0.5, 0.75), ["q1", "median", "q3"]).drop("n")
    return names.join(quartiles, "column_name", "left")


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``(column_name, p, value)`` with rank error at most ``n / accuracy``.

    Every value is an actual value of the column; one partially aggregated
    sketch per column, no exact pass.
    """
    values = long_values(df, columns)
    probs = [float(p) for p in probs]
    sk = values.groupBy("column_name").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    rows = sk.select(
        "column_name",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))),
    )
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, p) for c in columns for p in probs], "column_name string, p double")
    return F.broadcast(grid).join(rows, ["column_name", "p"], "left")
