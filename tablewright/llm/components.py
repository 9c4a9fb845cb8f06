"""Connected components of a link table, and survivors of duplicate groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not its component's smallest.

    ``links`` has two columns of one type. Each round first points every node's
    larger neighbours at its smallest one, then every node's smaller neighbours,
    which turns each component into a star in a number of rounds that grows with
    the logarithm of its diameter. Minima are partial aggregates, so a node with
    very many links gathers them in no single task.
    """
    a, b = links.columns
    state = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before = None
    while True:
        both = state.union(state.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        wide = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        low = wide.groupBy("node").agg(F.min("root").alias("low"))
        narrow = wide.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        state = materialize(narrow.union(low).distinct())
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return state
        before = now


def keep_documents(docs: DataFrame, decisions: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    ``decisions`` has ``doc_id`` (null counts as an id), ``text_key`` and ``kept``, a
    row for every row of ``docs``; the column ``text_key`` gives the same key for
    ``docs``. Of kept rows that repeat both id and text one stays.
    """
    # Longer than any column of docs, so the names are free.
    free = "_" * max(map(len, docs.columns))
    own_id, own_key = f"{free}id", f"{free}key"
    groups = decisions.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    changed = materialize(groups.where("not kept or copies > 1").select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("kept").alias(f"{free}kept")))
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (text_key == F.col(own_key))
    single = docs.join(changed, same, "left_anti")
    repeated = changed.where(F.col(f"{free}kept"))
    if repeated.isEmpty():
        return single
    copies = docs.join(repeated, same, "left_semi").withColumn(own_key, text_key)
    return single.unionByName(copies.dropDuplicates(["doc_id", own_key]).drop(own_key))
