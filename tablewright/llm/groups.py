"""Joins of rows to their groups where a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group is large when it holds more than one in this many grouped rows, so fewer than this many are.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: Column) -> DataFrame:
    """``rows`` with a struct ``group`` of the columns of their group, null without one.

    ``groups`` has one row for each ``key`` with its number of ``copies``; it is read
    three times, so it should be stored. Large groups, of which there are fewer than
    ``LARGE``, are broadcast, and their rows are dealt over the tasks by ``spread``:
    no task of the join that serves the others receives a whole large group.
    """
    total = groups.agg(F.sum("copies")).first()[0] or 0
    values = F.struct(*[c for c in groups.columns if c != key])
    large = groups.where(F.col("copies") * LARGE > total).select(key, values.alias("__large"))
    small = groups.select(key, values.alias("__small"), F.lit(0).cast("long").alias("__part"))
    part = F.when(F.col("__large").isNull(), F.lit(0)).otherwise(F.xxhash64(spread).bitwiseOR(F.lit(1)))
    marked = rows.join(F.broadcast(large), key, "left").withColumn("__part", part)
    joined = marked.join(small, [key, "__part"], "left").withColumn("group", F.coalesce("__large", "__small"))
    return joined.select(*rows.columns, "group")
