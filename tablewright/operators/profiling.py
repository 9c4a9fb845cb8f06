"""Table profiles: shape, column info, describe, value counts, bins and nulls.

Each profile is one fused aggregate over all the columns it covers, so a wide
table is scanned once per profile rather than once per column. Results are
long tables with a ``column_name`` field; statistics treat null and NaN alike
as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.bins import left_closed_bin, left_closed_edges, right_closed_edges
from tablewright.functions.missing import (
    column,
    field,
    is_missing,
    numeric_columns,
    present_double,
    quote,
    sql_double,
    sql_literal,
    sql_missing,
)
from tablewright.operators.quantiles import column_quartiles, exact_quantiles, long_values, wide_quantiles


def text_columns(df: DataFrame) -> list[str]:
    nums = set(numeric_columns(df))
    return [c for c in df.columns if c not in nums]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _counts_row(df: DataFrame, by: str | None = None, present: bool = True) -> DataFrame:
    """One aggregate: row count ``_n`` and, per column ``i``, ``_i`` = its
    non-missing (or missing) count; grouped by ``by`` when given."""
    pred = "NOT {}" if present else "{}"
    aggs = ["count(1) AS _n"] + [
        f"count_if({pred.format(sql_missing(f.name, f.dataType))}) AS _{i}" for i, f in enumerate(df.schema.fields)
    ]
    if by is None:
        return df.agg(*[F.expr(a) for a in aggs])
    return df.groupBy(column(by).alias("_g")).agg(*[F.expr(a) for a in aggs])


def _rows(df: DataFrame, structs) -> DataFrame:
    """Explode a one-row aggregate into rows, one struct per row."""
    return df.select(F.inline(F.array(*structs)))


def _inline(df: DataFrame, structs: list[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def table_info(df: DataFrame) -> DataFrame:
    """``column_name, position, data_type, non_null`` for every column."""
    fields = df.schema.fields
    return _inline(
        _counts_row(df),
        [
            f"struct({sql_literal(f.name)} AS column_name, {i + 1} AS position, "
            f"{sql_literal(f.dataType.simpleString())} AS data_type, CAST(_{i} AS BIGINT) AS non_null)"
            for i, f in enumerate(fields)
        ],
    )


def _null_structs(df: DataFrame) -> list[str]:
    return [
        f"struct({sql_literal(f.name)} AS column_name, CAST(_{i} AS BIGINT) AS num_rows_missing, "
        f"CAST(_{i} / _n AS DOUBLE) AS pct_rows_missing)"
        for i, f in enumerate(df.schema.fields)
    ]


def nulls_by_column(df: DataFrame) -> DataFrame:
    """``column_name, num_rows_missing, pct_rows_missing`` (a fraction, 0 to 1)."""
    return _inline(_counts_row(df, present=False), _null_structs(df))


def null_columns_above(df: DataFrame, threshold: int = 0) -> DataFrame:
    """Columns with more than ``threshold`` missing values."""
    return nulls_by_column(df).filter(F.col("num_rows_missing") > threshold)


def nulls_by_group(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (null is a group too) and column: missing count and share."""
    agg = _counts_row(df, by=by, present=False)
    return _inline(agg, _null_structs(df), keep=[f"_g AS {quote(by)}"])


def nulls_by_row(df: DataFrame) -> DataFrame:
    """``num_cols_missing, pct_cols_missing`` (a percentage, 0 to 100) and
    ``num_rows``, the number of rows missing that many columns."""
    fields = df.schema.fields
    m = " + ".join(f"CAST({sql_missing(f.name, f.dataType)} AS INT)" for f in fields)
    return (
        df.selectExpr(f"{m} AS num_cols_missing")
        .groupBy("num_cols_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .selectExpr(
            "CAST(num_cols_missing AS INT) AS num_cols_missing",
            f"num_cols_missing * 100.0D / {len(fields)} AS pct_cols_missing",
            "num_rows",
        )
    )


QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    ``exact=False`` keeps exact moments and uses bounded-error quartiles.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    keys = [*by, "column_name"]
    if exact:
        # Moments come from the quantile engine's first pass: one scan less.
        q = wide_quantiles(df, columns, QUARTILES, ["p25", "p50", "p75"], by=by,
                           with_moments=True)
        q = q.withColumn("count", F.col("n").cast("bigint"))
        if by:
            return q.select(*by, *DESCRIBE_COLUMNS)
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
        out = F.broadcast(names).join(q, "column_name", "left")
        return out.select(
            "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            *DESCRIBE_COLUMNS[2:],
        )
    if by:
        raise ValueError("approximate describe is per table")
    # One pass: exact moments and one bounded-error sketch per column.
    stats = long_values(df, columns).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES), 10_000).alias("q"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(names).join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def summarize(df: DataFrame) -> DataFrame:
    """One row per column: position, type, non-missing count, table row count,
    and for numeric columns the describe statistics (null for text)."""
    fields = df.schema.fields
    info = _inline(
        _counts_row(df),
        [
            f"struct({sql_literal(f.name)} AS column_name, {i + 1} AS position, "
            f"{sql_literal(f.dataType.simpleString())} AS data_type, CAST(_{i} AS BIGINT) AS non_null, "
            f"_n AS n_rows)"
            for i, f in enumerate(fields)
        ],
    )
    stats = describe(df)
    out = info.join(stats, "column_name", "left")
    return out.select(
        "column_name", "position", "data_type", "non_null", "n_rows",
        "count", "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """``value, n`` per distinct non-missing value, most frequent first, ties by value."""
    c = column(name)
    f = field(df, name)
    return (
        df.filter(~is_missing(c, f.dataType))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc())
    )


def _extremes(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """Min and max of each column's non-missing values (None when it has none)."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(
        *[F.expr(f"min({sql_double(c, types[c])})").alias(f"l{i}") for i, c in enumerate(columns)],
        *[F.expr(f"max({sql_double(c, types[c])})").alias(f"h{i}") for i, c in enumerate(columns)],
    ).first()
    return {
        c: (None if row[f"l{i}"] is None else (float(row[f"l{i}"]), float(row[f"h{i}"])))
        for i, c in enumerate(columns)
    }


def _sql_num(x: float) -> str:
    return f"({float(x)!r}D)"


def _binned(df: DataFrame, columns: Sequence[str], bins: int, closed: str) -> DataFrame:
    """Counts per (column, bin) with every bin listed.

    Values are unpivoted to ``(column_name, value)`` and matched to their
    column's edges from a small broadcast table; one short arithmetic
    expression, checked against the exact edges, bins every column.
    """
    edges_of = {}
    for c, ext in _extremes(df, columns).items():
        if ext is None:
            continue
        lo, hi = ext
        edges_of[c] = right_closed_edges(lo, hi, bins) if closed == "right" else left_closed_edges(lo, hi, bins)
    spark = df.sparkSession
    grid_rows = [(c, i, e[i], e[i + 1]) for c, e in edges_of.items() for i in range(bins)]
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, lo double, hi double")
    if not edges_of:
        return grid.withColumn("n", F.lit(0).cast("bigint"))
    table = spark.createDataFrame(
        [(c, float(e[1] - e[0]) if closed == "left" else float(e[2] - e[1]), [float(x) for x in e])
         for c, e in edges_of.items()],
        "column_name string, step double, edges array<double>",
    )
    # Arithmetic guess of the bin, then one correction against the exact
    # edges, which stay the single source of truth for every boundary.
    if closed == "left":
        guess = f"least(greatest(CAST(floor((value - edges[0]) / step) AS INT), 0), {bins - 1})"
        fix = (f"CASE WHEN g > 0 AND value < edges[g] THEN g - 1 "
               f"WHEN g < {bins - 1} AND value >= edges[g + 1] THEN g + 1 ELSE g END")
    else:
        guess = f"least(greatest(CAST(floor((value - edges[1]) / step) AS INT) + 1, 0), {bins - 1})"
        fix = (f"CASE WHEN g > 0 AND value <= edges[g] THEN g - 1 "
               f"WHEN g < {bins - 1} AND value > edges[g + 1] THEN g + 1 ELSE g END")
    counts = (
        long_values(df, list(edges_of))
        .join(F.broadcast(table), "column_name")
        .selectExpr("column_name", "value", "edges", f"{guess} AS g")
        .selectExpr("column_name", f"{fix} AS bin")
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        F.broadcast(grid)
        .join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def binned_counts(df: DataFrame, name: str, bins: int = 10) -> DataFrame:
    """``bin, lo, hi, n``: equal-width right-closed bins, first edge lowered by
    0.1% of the range, empty bins included."""
    return _binned(df, [name], bins, "right").drop("column_name")


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """``column_name, bin, lo, hi, n``: equal-width left-closed bins with the last
    bin closed, for every numeric column; empty bins included."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    return _binned(df, columns, bins, "left")


def profile_value_counts(df: DataFrame, bins: int = 10) -> DataFrame:
    """Value counts of every column: exact frequencies for text columns, right-closed
    bins for numeric ones. ``column_name, value, bin, lo, hi, n``."""
    texts = text_columns(df)
    nums = numeric_columns(df)
    parts = []
    if texts:
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), column(c).cast("string").alias("value")) for c in texts]
        )
        parts.append(
            df.select(F.inline(cells))
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                "column_name", "value",
                F.lit(None).cast("int").alias("bin"),
                F.lit(None).cast("double").alias("lo"),
                F.lit(None).cast("double").alias("hi"),
                "n",
            )
        )
    if nums:
        parts.append(
            _binned(df, nums, bins, "right").select(
                "column_name", F.lit(None).cast(StringType()).alias("value"), "bin", "lo", "hi", "n"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """``column_name, p, value``: exact interpolated quantiles, null for a column
    without values."""
    from tablewright.operators.quantiles import quantile_table

    return quantile_table(df, columns, probs)


def group_quantiles(df: DataFrame, by: str, name: str, probs=QUARTILES, names=("q1", "median", "q3")) -> DataFrame:
    """Per non-null ``by``: ``n`` non-missing values of ``name`` and its exact quantiles."""
    base = df.filter(column(by).isNotNull())
    return wide_quantiles(base, [name], probs, list(names), by=[by]).drop("column_name")


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values on or inside the k-IQR fences) and
    the count of values outside the fences, per column."""
    q = column_quartiles(df, columns)
    fences = q.withColumn("lf", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "uf", F.col("q3") + k * (F.col("q3") - F.col("q1"))
    )
    v = long_values(df, columns).join(F.broadcast(fences.select("column_name", "lf", "uf")), "column_name")
    whisk = v.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("lf")) | (F.col("value") > F.col("uf"))).alias("n_outliers"),
    )
    return q.join(whisk, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def pairwise_regression(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Least-squares line of every later column on every earlier one:
    ``x_column, y_column, slope, intercept, r2, n`` over rows with both present."""
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    aggs = []
    for j, (x, y) in enumerate(pairs):
        xv, yv = present_double(df, x), present_double(df, y)
        aggs += [
            F.regr_slope(yv, xv).alias(f"s{j}"),
            F.regr_intercept(yv, xv).alias(f"i{j}"),
            F.regr_r2(yv, xv).alias(f"r{j}"),
            F.regr_count(yv, xv).alias(f"n{j}"),
        ]
    agg = df.agg(*aggs)
    return _rows(
        agg,
        [
            F.struct(
                F.lit(x).alias("x_column"),
                F.lit(y).alias("y_column"),
                F.col(f"s{j}").cast("double").alias("slope"),
                F.col(f"i{j}").cast("double").alias("intercept"),
                F.col(f"r{j}").cast("double").alias("r2"),
                F.col(f"n{j}").cast("bigint").alias("n"),
            )
            for j, (x, y) in enumerate(pairs)
        ],
    )


def grid_bins(df: DataFrame, x: str, y: str, bins: int = 10) -> tuple[list[float], list[float]]:
    """Left-closed equal-width edges of ``x`` and ``y`` over the whole table."""
    ext = _extremes(df, [x, y])
    if ext[x] is None or ext[y] is None:
        return [], []
    return left_closed_edges(*ext[x], bins), left_closed_edges(*ext[y], bins)


def scatter_density(df: DataFrame, x: str, y: str, hue: str | None, bins: int = 10,
                    names: tuple[str, str] = ("x_bin", "y_bin")) -> DataFrame:
    """Counts per (hue, x bin, y bin) cell holding at least one row."""
    ex, ey = grid_bins(df, x, y, bins)
    if not ex:
        raise ValueError("no values to bin")
    cols = ([column(hue).alias(hue)] if hue else []) + [
        left_closed_bin(present_double(df, x), ex).alias(names[0]),
        left_closed_bin(present_double(df, y), ey).alias(names[1]),
    ]
    keys = ([hue] if hue else []) + list(names)
    return df.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_mean(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-null ``key``: mean of each column and ``n`` rows."""
    return (
        df.filter(column(key).isNotNull())
        .groupBy(column(key).alias(key))
        .agg(*[F.avg(present_double(df, c)).alias(c) for c in columns], F.count(F.lit(1)).alias("n"))
    )


def distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``column_name, distinct_estimate`` from HyperLogLog++ sketches (relative
    standard deviation ``rsd``), null and NaN not counted, text compared exactly.

    Values are unpivoted as their 64-bit hashes, so columns of every type share
    one sketch aggregate grouped by column.
    """
    fields = df.schema.fields
    cells = ", ".join(
        f"struct({sql_literal(f.name)} AS column_name, "
        f"CASE WHEN NOT {sql_missing(f.name, f.dataType)} THEN xxhash64({quote(f.name)}) END AS v)"
        for f in fields
    )
    est = (
        df.selectExpr(f"inline(array({cells}))")
        .groupBy("column_name")
        .agg(F.approx_count_distinct("v", rsd).cast("double").alias("distinct_estimate"))
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    return F.broadcast(names).join(est, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate")
    )


__all__ = [
    "table_shape", "table_info", "nulls_by_column", "null_columns_above", "nulls_by_group", "nulls_by_row",
    "describe", "summarize", "value_counts", "binned_counts", "histogram", "profile_value_counts",
    "quantiles", "group_quantiles", "boxplot_stats", "pairwise_regression", "scatter_density", "group_mean",
    "distinct_counts", "exact_quantiles",
]
