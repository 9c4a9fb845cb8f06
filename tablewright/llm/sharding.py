"""Split a corpus into shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. Only a shard that
exceeds the limit is split, on its next bit, so small shards stay whole and a row's
shard follows from its hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.documents import read_documents
from tablewright.session import materialize

#: Hash bits that one pass over the sizes decides.
STEP_BITS = 12


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of a row's hashes as text."""
    return F.substring("bits", F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def _binary(name: str) -> Column:
    return F.lpad(F.conv(F.hex(name), 16, 2), 64, "0")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` and the ``shard`` of every row, with the shard's ``shard_bytes``.

    ``shard`` is the bit prefix that its rows share; all rows of one small table lie
    in shard ``""``. A shard holds at most ``max_bytes`` bytes of text unless a
    single longer document fills it. The hash covers id and text, followed by one
    of the row's place in the table, which parts rows that repeat both. A null text has no bytes.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("hash"),
        F.xxhash64(F.monotonically_increasing_id()).alias("place"),
    )
    rows = materialize(rows).withColumn("bits", F.concat(_binary("hash"), _binary("place")))
    open_rows, depth, done = rows.select("bits", "n_bytes"), 0, None
    while True:
        # Sizes of the finest prefixes of this pass, then of all their ancestors.
        last = min(depth + STEP_BITS, 128)
        fine = open_rows.groupBy(_prefix(last).alias("bits")).agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows"))
        levels = fine.select("n", "rows", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"), "bits")
        sizes = levels.groupBy(_prefix(F.col("depth")).alias("shard"), "depth").agg(F.sum("n").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1) | (F.col("depth") == 128)
        sizes = materialize(sizes.withColumn("fits", fits))
        parents = sizes.where("not fits").select(F.col("shard").alias("parent"))
        # A shard ends where its prefix fits and the one a bit shorter doesn't.
        leaf = sizes.where("fits").withColumn("parent", F.col("shard").substr(F.lit(1), F.col("depth") - 1))
        leaf = leaf.where(F.col("depth") == depth).unionByName(leaf.where(F.col("depth") > depth).join(parents, "parent", "left_semi").select(leaf.columns))
        leaf = leaf.select("shard", "shard_bytes")
        done = leaf if done is None else done.unionByName(leaf)
        full = sizes.where(~F.col("fits") & (F.col("depth") == last)).select(F.col("shard").alias("full"))
        if full.isEmpty():
            break
        open_rows = open_rows.join(full, _prefix(last) == F.col("full"), "left_semi")
        depth = last + 1
    directory = materialize(done)
    depths = [r[0] for r in directory.select(F.length("shard")).distinct().collect()]
    candidates = F.array(*[_prefix(d) for d in sorted(depths)])
    keyed = rows.withColumn("shard", F.explode(candidates)).join(directory, "shard")
    return keyed.select("doc_id", "n_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with shards of up to 16 MiB of text."""
    return assign_shards(read_documents(spark, tables_dir), 16 << 20)
